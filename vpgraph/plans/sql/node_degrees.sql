-- Out- and in-degree of every node over distinct edges.
WITH e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
n AS (SELECT pred, sub AS id FROM e UNION SELECT pred, obj FROM e),
o AS (SELECT pred, sub AS id, count(*) AS c FROM e GROUP BY pred, sub),
i AS (SELECT pred, obj AS id, count(*) AS c FROM e GROUP BY pred, obj)
SELECT n.pred, n.id::BIGINT AS id, coalesce(o.c, 0)::BIGINT AS out_deg, coalesce(i.c, 0)::BIGINT AS in_deg
FROM n LEFT JOIN o USING (pred, id) LEFT JOIN i USING (pred, id)
