-- How often each predicate links two classes; classes are the objects of :type_pred, or 0.
WITH e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
t AS (SELECT sub AS id, obj AS class FROM e WHERE pred = ':type_pred')
SELECT e.pred, coalesce(a.class, 0) AS sub_class, coalesce(b.class, 0) AS obj_class,
       count(*) AS edges, count(DISTINCT e.sub) AS subs, count(DISTINCT e.obj) AS objs
FROM e LEFT JOIN t a ON a.id = e.sub LEFT JOIN t b ON b.id = e.obj
GROUP BY ALL
