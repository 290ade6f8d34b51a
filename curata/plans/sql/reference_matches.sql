WITH batches AS (SELECT DISTINCT candidate_id, batch_id FROM candidate_rows),
qa AS (
  SELECT b.candidate_id, upper(trim(q.record_id, ' ')) AS id_n, q.reference_c
  FROM qa_samples q JOIN batches b ON q.batch_id = b.batch_id
),
cand AS (
  SELECT candidate_id, upper(trim(record_id, ' ')) AS id_n, temperature_c FROM candidate_rows WHERE record_id IS NOT NULL
)
SELECT c.candidate_id, c.id_n AS record_id, count(*) AS pairs,
       coalesce(bool_and(c.temperature_c IS NOT NULL AND q.reference_c IS NOT NULL
                         AND abs(c.temperature_c - q.reference_c) <= 0.05), false) AS agrees,
       max(abs(c.temperature_c - q.reference_c))::DECIMAL(9,2) AS max_abs_diff
FROM cand c JOIN qa q ON c.candidate_id = q.candidate_id AND c.id_n = q.id_n
GROUP BY ALL
