-- Every triple as given.
SELECT pred::VARCHAR AS pred, sub::BIGINT AS sub, obj::BIGINT AS obj FROM vp_triples
