-- The stored rows of predicate 10071.
SELECT sub::BIGINT AS sub, obj::BIGINT AS obj FROM vp_triples WHERE pred = '10071'
