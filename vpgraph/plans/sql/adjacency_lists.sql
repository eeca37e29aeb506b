-- Sorted distinct objects of every subject.
WITH e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL)
SELECT pred, sub::BIGINT AS sub, list_sort(list(obj::BIGINT)) AS objs FROM e GROUP BY pred, sub
