-- Each set of predicates on a subject, its subjects, and their edges of each predicate.
WITH e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
n AS (SELECT sub, pred, count(*) AS n FROM e GROUP BY ALL),
s AS (SELECT sub, list(pred ORDER BY pred) AS preds FROM n GROUP BY sub),
p AS (SELECT preds, pred, sum(n)::BIGINT AS n, count(*) AS subjects FROM s JOIN n USING (sub) GROUP BY ALL)
SELECT preds, max(subjects) AS subjects, list(n ORDER BY pred) AS edges FROM p GROUP BY preds
