-- Per node reached from the predicate's largest node id by a walk of at most :cap edges:
-- the greatest length of such a walk.
WITH RECURSIVE
e AS MATERIALIZED (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
seeds AS (SELECT pred, max(greatest(sub, obj)) AS seed FROM e GROUP BY pred),
w(pred, v, d) AS (
  SELECT pred, seed, 0 FROM seeds
  UNION
  SELECT w.pred, e.obj, w.d + 1 FROM w JOIN e ON e.pred = w.pred AND e.sub = w.v WHERE w.d < :cap)
SELECT pred, v::BIGINT AS id, max(d)::INT AS val FROM w GROUP BY pred, v
