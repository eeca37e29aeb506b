-- How many nodes of each predicate have each out-degree and in-degree.
WITH e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
n AS (SELECT pred, sub AS id FROM e UNION SELECT pred, obj FROM e),
d AS (
  SELECT pred, id, (SELECT count(*) FROM e WHERE e.pred = n.pred AND e.sub = n.id) AS o,
         (SELECT count(*) FROM e WHERE e.pred = n.pred AND e.obj = n.id) AS i
  FROM n
)
SELECT pred, degree::BIGINT AS degree, sum(o)::BIGINT AS out_nodes, sum(i)::BIGINT AS in_nodes
FROM (SELECT pred, o AS degree, 1 AS o, 0 AS i FROM d UNION ALL SELECT pred, i, 0, 1 FROM d)
GROUP BY pred, degree
