-- Edges that follow from others: heads work for, workers are members of, and parts of parts are parts.
WITH RECURSIVE e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
c(pred, sub, obj) AS (
  SELECT * FROM e WHERE pred IN ('10051', '10102', '10195')
  UNION SELECT c.pred, c.sub, e.obj FROM c JOIN e ON e.pred = c.pred AND e.sub = c.obj
),
w AS (
  SELECT '10151' AS pred, sub, obj FROM e WHERE pred = '10166'
  UNION SELECT '10042', sub, obj FROM e WHERE pred IN ('10166', '10151')
)
(SELECT * FROM c UNION SELECT * FROM w) EXCEPT SELECT * FROM e
