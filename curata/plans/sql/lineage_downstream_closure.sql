WITH RECURSIVE edges AS (
  SELECT DISTINCT i.namespace AS un, i.name AS u, o.namespace AS dn, o.name AS d
  FROM (SELECT unnest(inputs) AS i, outputs FROM lineage_events WHERE event_type = 'COMPLETE') e,
       (SELECT unnest(e.outputs) AS o)
),
nodes AS (SELECT count(*) AS n FROM (SELECT un, u FROM edges UNION SELECT dn, d FROM edges)),
reach(un, u, dn, d, hops) AS (
  SELECT un, u, dn, d, 1 FROM edges
  UNION
  SELECT r.un, r.u, e.dn, e.d, r.hops + 1
  FROM reach r JOIN edges e ON r.dn = e.un AND r.d = e.u
  WHERE r.hops < (SELECT n FROM nodes)
)
SELECT un AS upstream_namespace, u AS upstream_name, dn AS downstream_namespace, d AS downstream_name, min(hops) AS hops
FROM reach GROUP BY ALL
