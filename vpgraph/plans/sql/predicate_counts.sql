-- Rows, distinct edges and distinct nodes per predicate.
WITH e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
n AS (SELECT pred, sub AS id FROM e UNION SELECT pred, obj FROM e),
r AS (SELECT pred, count(*) AS rows FROM vp_triples GROUP BY pred),
ec AS (SELECT pred, count(*) AS edges FROM e GROUP BY pred),
nc AS (SELECT pred, count(*) AS nodes FROM n GROUP BY pred)
SELECT r.pred, r.rows::BIGINT AS rows, coalesce(ec.edges, 0)::BIGINT AS edges, coalesce(nc.nodes, 0)::BIGINT AS nodes
FROM r LEFT JOIN ec USING (pred) LEFT JOIN nc USING (pred)
