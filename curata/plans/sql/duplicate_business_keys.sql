SELECT candidate_id, upper(trim(record_id, ' ')) AS record_id, count(*) AS rows
FROM candidate_rows
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
