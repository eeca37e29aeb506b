-- Distinct edges with weight 1.
SELECT DISTINCT pred, sub::BIGINT AS sub, obj::BIGINT AS obj, 1::INT AS w
FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL
