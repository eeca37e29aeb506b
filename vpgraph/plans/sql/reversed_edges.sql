-- Every distinct edge with its ends swapped.
SELECT DISTINCT pred, obj::BIGINT AS sub, sub::BIGINT AS obj
FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL
