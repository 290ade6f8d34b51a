WITH batches AS (SELECT DISTINCT candidate_id, batch_id FROM candidate_rows),
qa AS (
  SELECT b.candidate_id, upper(trim(q.record_id, ' ')) AS id_n, q.reference_c
  FROM qa_samples q JOIN batches b ON q.batch_id = b.batch_id
),
cand AS (
  SELECT candidate_id, upper(trim(record_id, ' ')) AS id_n, temperature_c FROM candidate_rows WHERE record_id IS NOT NULL
),
qa_flags AS (
  SELECT q.candidate_id,
         EXISTS (SELECT 1 FROM cand c WHERE c.candidate_id = q.candidate_id AND c.id_n = q.id_n) AS matched,
         EXISTS (SELECT 1 FROM cand c WHERE c.candidate_id = q.candidate_id AND c.id_n = q.id_n
                 AND abs(c.temperature_c - q.reference_c) <= 0.05) AS agreeing
  FROM qa q
),
qs AS (
  SELECT candidate_id, count(*) AS qa_rows, count(*) FILTER (WHERE matched) AS matched_rows,
         count(*) FILTER (WHERE agreeing) AS agreeing_rows
  FROM qa_flags GROUP BY candidate_id
),
late AS (
  SELECT candidate_id, count(*) AS rows,
         count(*) FILTER (WHERE NOT coalesce(event_time_utc IS NOT NULL AND ingest_time_utc IS NOT NULL
                          AND event_time_utc <= ingest_time_utc AND ingest_time_utc <= TIMESTAMP '2026-02-09 00:00:00'
                          AND epoch(ingest_time_utc) - epoch(event_time_utc) > 900, false)) AS not_late
  FROM candidate_rows GROUP BY candidate_id
),
m AS (
  SELECT l.candidate_id, coalesce(qa_rows, 0) AS qa_rows, coalesce(matched_rows, 0) AS matched_rows,
         coalesce(agreeing_rows, 0) AS agreeing_rows,
         CASE WHEN coalesce(qa_rows, 0) > 0 THEN coalesce(matched_rows, 0) / qa_rows END AS coverage,
         CASE WHEN coalesce(matched_rows, 0) > 0 THEN agreeing_rows / matched_rows ELSE 0.0 END AS agreement,
         CASE WHEN rows > 0 THEN not_late / rows END AS not_late_share
  FROM late l LEFT JOIN qs USING (candidate_id)
)
SELECT *, coalesce(coverage >= 1.0 AND agreement >= 0.95 AND not_late_share >= 0.95, false) AS passed FROM m
