WITH objs AS (
  SELECT source_object, 'CSV' AS format, count(*) AS records FROM obs_records GROUP BY ALL
  UNION ALL
  SELECT source_object, 'JSONL' AS format, count(*) AS records FROM obs_lines GROUP BY ALL
)
SELECT 'tlm-raw' AS store_id,
       regexp_extract(source_object, '^s3://([^/]*)/(.*)$', 1) AS bucket,
       regexp_extract(source_object, '^s3://([^/]*)/(.*)$', 2) AS key,
       o.format, o.records, m.bytes, m.sha256,
       TIMESTAMPTZ '2026-02-09 00:00:00+00' AS retrieved_at_utc
FROM objs o LEFT JOIN source_manifest m ON m.object_key = o.source_object
