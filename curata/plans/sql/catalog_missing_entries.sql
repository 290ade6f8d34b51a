SELECT o.name, count(DISTINCT e.run_id) AS runs
FROM (SELECT run_id, unnest(outputs) AS o FROM lineage_events WHERE event_type = 'COMPLETE' AND job.name = 'curate') e
WHERE o.name NOT IN (SELECT dataset_id FROM catalog_entries WHERE dataset_id IS NOT NULL)
GROUP BY o.name
