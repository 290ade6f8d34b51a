WITH counts AS (
  SELECT source_object, count(*) AS actual_records
  FROM (SELECT source_object FROM obs_records UNION ALL SELECT source_object FROM obs_lines)
  GROUP BY source_object
)
SELECT coalesce(m.object_key, c.source_object) AS object_key,
       m.records AS expected_records,
       coalesce(c.actual_records, 0) AS actual_records,
       CASE WHEN m.object_key IS NOT NULL AND c.source_object IS NULL THEN 'MISSING'
            WHEN m.object_key IS NULL THEN 'UNLISTED'
            WHEN m.records = c.actual_records THEN 'OK'
            ELSE 'ROW_COUNT' END AS status
FROM source_manifest m FULL OUTER JOIN counts c ON m.object_key = c.source_object
