-- Distinct ends of the distinct edges of every predicate.
WITH e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL)
SELECT pred, sub::BIGINT AS id FROM e UNION SELECT pred, obj::BIGINT FROM e
