-- Distinct (pred, sub, obj) with both ends set.
SELECT DISTINCT pred, sub::BIGINT AS sub, obj::BIGINT AS obj
FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL
