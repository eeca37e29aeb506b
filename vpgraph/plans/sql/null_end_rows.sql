-- Triples with a null subject or object.
SELECT pred, sub::BIGINT AS sub, obj::BIGINT AS obj FROM vp_triples WHERE sub IS NULL OR obj IS NULL
