WITH steps AS (
  SELECT batch_id, candidate_id, lag(candidate_id) OVER (PARTITION BY batch_id ORDER BY candidate_id) AS previous_candidate_id
  FROM (SELECT DISTINCT batch_id, candidate_id FROM candidate_rows)
),
current_rows AS (
  SELECT s.*, c.* EXCLUDE (batch_id, candidate_id)
  FROM steps s JOIN candidate_rows c ON c.batch_id = s.batch_id AND c.candidate_id = s.candidate_id
  WHERE s.previous_candidate_id IS NOT NULL
),
previous_rows AS (
  SELECT s.*, c.* EXCLUDE (batch_id, candidate_id)
  FROM steps s JOIN candidate_rows c ON c.batch_id = s.batch_id AND c.candidate_id = s.previous_candidate_id
),
changes AS (
  SELECT 'ADDED' AS change, * FROM (SELECT * FROM current_rows EXCEPT ALL SELECT * FROM previous_rows)
  UNION ALL
  SELECT 'REMOVED' AS change, * FROM (SELECT * FROM previous_rows EXCEPT ALL SELECT * FROM current_rows)
)
SELECT batch_id, candidate_id, previous_candidate_id, change, record_id, sensor_id, site, event_time_utc, ingest_time_utc,
  temperature_c, is_late, source_object, source_row, source_sha256, count(*) AS copies
FROM changes
GROUP BY ALL
