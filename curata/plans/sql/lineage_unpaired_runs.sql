WITH g AS (
  SELECT run_id,
         count(*) FILTER (WHERE event_type = 'START') AS starts,
         count(*) FILTER (WHERE event_type = 'COMPLETE') AS completes,
         count(*) FILTER (WHERE event_type = 'FAIL') AS fails,
         arg_min(job.name, (event_time, job.name)) AS job_name
  FROM lineage_events
  GROUP BY run_id
)
SELECT run_id, job_name, starts, completes, fails,
       CASE WHEN starts = 0 THEN 'NO_START'
            WHEN completes + fails = 0 THEN 'NO_END'
            WHEN fails > 0 AND completes = 0 THEN 'FAILED'
            ELSE 'REPEATED' END AS issue
FROM g
WHERE starts <> 1 OR completes + fails <> 1
