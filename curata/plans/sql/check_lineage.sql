WITH names AS (
  SELECT DISTINCT o.name FROM (SELECT unnest(outputs) AS o FROM lineage_events WHERE event_type = 'COMPLETE')
),
cands AS (SELECT DISTINCT candidate_id FROM candidate_rows),
req AS (
  SELECT candidate_id, unnest([candidate_id, candidate_id || '/quarantine', candidate_id || '/duplicates']) AS name FROM cands
),
missing AS (
  SELECT candidate_id, list_sort(list(name)) AS missing_outputs
  FROM req WHERE name NOT IN (SELECT name FROM names WHERE name IS NOT NULL) GROUP BY candidate_id
)
SELECT c.candidate_id,
       EXISTS (SELECT 1 FROM names n WHERE starts_with(n.name, c.candidate_id)) AS has_complete,
       coalesce(m.missing_outputs, []) AS missing_outputs,
       EXISTS (SELECT 1 FROM names n WHERE starts_with(n.name, c.candidate_id)) AND m.candidate_id IS NULL AS lineage_ok
FROM cands c LEFT JOIN missing m USING (candidate_id)
