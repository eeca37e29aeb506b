-- The edges of all other predicates after equal nodes (:same) have taken the smallest id among them.
WITH RECURSIVE e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
link AS (SELECT sub AS a, obj AS b FROM e WHERE pred = ':same' UNION SELECT obj, sub FROM e WHERE pred = ':same'),
r(id, other) AS (SELECT a, a FROM link UNION SELECT r.id, link.b FROM r JOIN link ON link.a = r.other),
m AS (SELECT id, min(other) AS first FROM r GROUP BY id)
SELECT pred, coalesce(x.first, sub) AS sub, coalesce(y.first, obj) AS obj, count(*) AS merged
FROM e LEFT JOIN m x ON x.id = sub LEFT JOIN m y ON y.id = obj WHERE pred <> ':same'
GROUP BY ALL
