WITH needed AS (
  SELECT DISTINCT unnest(upstream_ids) AS asset_id FROM storage_assets WHERE state = 'ACTIVE'
),
j AS (
  SELECT a.asset_id, a.data_class, a.holds,
         CASE WHEN a.clock_at IS NOT NULL AND p.retention_days IS NOT NULL
              THEN a.clock_at + to_days(p.retention_days) END AS expires_at,
         n.asset_id IS NOT NULL AS needed
  FROM storage_assets a
  LEFT JOIN retention_policy p USING (data_class)
  LEFT JOIN needed n USING (asset_id)
)
SELECT asset_id, data_class, expires_at,
       coalesce(TIMESTAMPTZ '2026-05-01 00:00:00+00' >= expires_at, false) AS expired,
       CASE WHEN len(coalesce(holds, [])) > 0 THEN 'KEEP_HOLD'
            WHEN needed THEN 'KEEP_ACTIVE_DEPENDENCY'
            WHEN expires_at IS NULL THEN 'KEEP_UNKNOWN_CLOCK'
            WHEN NOT (TIMESTAMPTZ '2026-05-01 00:00:00+00' >= expires_at) THEN 'KEEP_NOT_EXPIRED'
            ELSE 'ELIGIBLE_FOR_REVIEW' END AS action
FROM j
