WITH base AS (
  SELECT candidate_id, count(*) AS rows, count(DISTINCT record_id) AS distinct_record_ids,
         count(*) FILTER (WHERE temperature_c IS NULL) AS null_temperature_rows,
         count(*) FILTER (WHERE temperature_c IS NOT NULL AND (temperature_c < -30 OR temperature_c > 60)) AS out_of_range_rows,
         count(*) FILTER (WHERE record_id IS NULL OR sensor_id IS NULL OR site IS NULL OR event_time_utc IS NULL
                          OR ingest_time_utc IS NULL OR temperature_c IS NULL OR is_late IS NULL
                          OR source_object IS NULL OR source_row IS NULL OR source_sha256 IS NULL) AS required_failure_rows
  FROM candidate_rows GROUP BY candidate_id
),
batches AS (SELECT DISTINCT candidate_id, batch_id FROM candidate_rows),
qa AS (
  SELECT b.candidate_id, upper(trim(q.record_id, ' ')) AS id_n, q.reference_c
  FROM qa_samples q JOIN batches b ON q.batch_id = b.batch_id
),
cand AS (
  SELECT candidate_id, upper(trim(record_id, ' ')) AS id_n, temperature_c FROM candidate_rows WHERE record_id IS NOT NULL
),
qa_rows AS (SELECT candidate_id, count(*) AS qa_rows FROM qa GROUP BY candidate_id),
matched AS (
  SELECT q.candidate_id, count(DISTINCT q.id_n) AS qa_matched_ids
  FROM qa q JOIN cand c ON q.candidate_id = c.candidate_id AND q.id_n = c.id_n
  GROUP BY q.candidate_id
),
agreeing AS (
  SELECT q.candidate_id, count(DISTINCT q.id_n) AS qa_agreeing_ids
  FROM qa q JOIN cand c ON q.candidate_id = c.candidate_id AND q.id_n = c.id_n
  WHERE abs(c.temperature_c - q.reference_c) <= 0.05
  GROUP BY q.candidate_id
)
SELECT b.candidate_id, rows, distinct_record_ids, rows - distinct_record_ids AS duplicate_rows,
       null_temperature_rows, out_of_range_rows, required_failure_rows,
       coalesce(qa_rows, 0) AS qa_rows, coalesce(qa_matched_ids, 0) AS qa_matched_ids,
       coalesce(qa_agreeing_ids, 0) AS qa_agreeing_ids,
       CASE WHEN coalesce(qa_rows, 0) > 0 THEN coalesce(qa_matched_ids, 0) / qa_rows END AS qa_coverage,
       CASE WHEN coalesce(qa_rows, 0) > 0 THEN coalesce(qa_agreeing_ids, 0) / qa_rows END AS qa_agreement
FROM base b
LEFT JOIN qa_rows USING (candidate_id)
LEFT JOIN matched USING (candidate_id)
LEFT JOIN agreeing USING (candidate_id)
