-- Per node reachable from node :seed in predicates where :seed is a node and no cycle is
-- reachable from it: edges of the longest path from :seed to the node.
WITH RECURSIVE
e AS MATERIALIZED (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
n AS MATERIALIZED (SELECT pred, sub AS id FROM e UNION SELECT pred, obj FROM e),
nc AS MATERIALIZED (SELECT pred, count(*) AS nodes FROM n GROUP BY pred),
w(pred, v, d) USING KEY (pred, v) AS (
  SELECT pred, id, 0 FROM n WHERE id = :seed
  UNION
  SELECT x.pred, x.obj, x.d FROM (
    SELECT w.pred, e.obj, max(w.d + 1) AS d
    FROM w JOIN e ON e.pred = w.pred AND e.sub = w.v JOIN nc ON nc.pred = w.pred
    WHERE w.d < nc.nodes
    GROUP BY w.pred, e.obj) x
  LEFT JOIN recurring.w r ON r.pred = x.pred AND r.v = x.obj
  WHERE r.d IS NULL OR x.d > r.d),
cyc AS (SELECT DISTINCT w.pred FROM w JOIN nc USING (pred) WHERE w.d >= nc.nodes)
SELECT pred, v::BIGINT AS id, d::INT AS val FROM w WHERE pred NOT IN (SELECT pred FROM cyc)
