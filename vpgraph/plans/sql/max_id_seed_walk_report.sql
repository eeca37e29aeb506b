-- Per store id: distinct edges, nodes and the longest walk of at most :cap edges that
-- starts at the predicate's largest node id, with its status.
WITH RECURSIVE
store AS (SELECT pred FROM vp_triples UNION SELECT pred FROM pred_dict),
raw AS (SELECT pred, count(*) AS nrows, count(*) FILTER (WHERE sub IS NULL OR obj IS NULL) AS nulls
        FROM vp_triples GROUP BY pred),
e AS MATERIALIZED (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
n AS MATERIALIZED (SELECT pred, sub AS id FROM e UNION SELECT pred, obj FROM e),
ec AS (SELECT pred, count(*) AS edges FROM e GROUP BY pred),
nc AS (SELECT pred, count(*) AS nodes, max(id) AS seed FROM n GROUP BY pred),
w(pred, v, d) AS (
  SELECT pred, seed, 0 FROM nc
  UNION
  SELECT w.pred, e.obj, w.d + 1 FROM w JOIN e ON e.pred = w.pred AND e.sub = w.v WHERE w.d < :cap),
lp AS (SELECT pred, max(d) AS lp FROM w GROUP BY pred)
SELECT s.pred,
       coalesce(ec.edges, 0)::BIGINT AS edges,
       coalesce(nc.nodes, 0)::BIGINT AS nodes,
       (CASE WHEN coalesce(raw.nrows, 0) = 0 THEN -1 WHEN raw.nulls > 0 THEN NULL ELSE lp.lp END)::INT AS longest_path,
       CASE WHEN coalesce(raw.nrows, 0) = 0 THEN 'EMPTY' WHEN raw.nulls > 0 THEN 'INVALID_NULL'
            WHEN lp.lp = :cap THEN 'CAPPED' ELSE 'OK' END AS status
FROM store s LEFT JOIN raw USING (pred) LEFT JOIN ec USING (pred) LEFT JOIN nc USING (pred) LEFT JOIN lp USING (pred)
