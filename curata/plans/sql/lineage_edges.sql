SELECT DISTINCT run_id, job.name AS job_name,
       i.namespace AS input_namespace, i.name AS input_name,
       o.namespace AS output_namespace, o.name AS output_name
FROM (SELECT run_id, job, unnest(inputs) AS i, outputs FROM lineage_events WHERE event_type = 'COMPLETE') e,
     (SELECT unnest(e.outputs) AS o)
