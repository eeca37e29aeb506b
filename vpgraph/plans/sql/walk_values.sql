-- Per node of every predicate: the greatest length (at most :cap) of a walk ending there,
-- all nodes starting together.
WITH RECURSIVE
e AS MATERIALIZED (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
n AS MATERIALIZED (SELECT pred, sub AS id FROM e UNION SELECT pred, obj FROM e),
w(pred, v, d) AS (
  SELECT pred, id, 0 FROM n
  UNION
  SELECT w.pred, e.obj, w.d + 1 FROM w JOIN e ON e.pred = w.pred AND e.sub = w.v WHERE w.d < :cap)
SELECT pred, v::BIGINT AS id, max(d)::INT AS val FROM w GROUP BY pred, v
