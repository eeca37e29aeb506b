-- Per node: the maximum over walks of at most :cap edges ending there of
-- (id of the walk's first node + its number of edges).
WITH RECURSIVE
e AS MATERIALIZED (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
n AS MATERIALIZED (SELECT pred, sub AS id FROM e UNION SELECT pred, obj FROM e),
w(pred, v, d, val) AS (
  SELECT pred, id, 0, id::BIGINT FROM n
  UNION ALL
  SELECT w.pred, e.obj, w.d + 1, max(w.val + 1) FROM w JOIN e ON e.pred = w.pred AND e.sub = w.v
  WHERE w.d < :cap GROUP BY w.pred, e.obj, w.d)
SELECT pred, v::BIGINT AS id, max(val)::BIGINT AS val FROM w GROUP BY pred, v
