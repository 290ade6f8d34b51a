WITH decisions AS (
  SELECT DISTINCT ON (decision_id) candidate_id, decision_id, evaluated_at, decision,
    list_sort(list_distinct(coalesce(reasons, []))) AS reasons
  FROM gate_decisions
),
ordered AS (
  SELECT *,
    coalesce(lag(reasons) OVER in_time, []) AS before,
    count(*) FILTER (decision <> 'REJECT') OVER in_time AS passes
  FROM decisions
  WINDOW in_time AS (PARTITION BY candidate_id ORDER BY evaluated_at, decision_id ROWS UNBOUNDED PRECEDING)
)
SELECT candidate_id, decision_id, evaluated_at, decision, reasons,
  list_filter(reasons, lambda r: NOT list_contains(before, r)) AS new_reasons,
  list_filter(before, lambda r: NOT list_contains(reasons, r)) AS cleared_reasons,
  CASE WHEN decision = 'REJECT' THEN min(evaluated_at) FILTER (decision = 'REJECT') OVER (PARTITION BY candidate_id, passes) END AS failing_since
FROM ordered
