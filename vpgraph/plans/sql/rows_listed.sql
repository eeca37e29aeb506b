-- Triples of predicates the list names (exact text).
SELECT pred, sub::BIGINT AS sub, obj::BIGINT AS obj FROM vp_triples
WHERE pred IN (SELECT value FROM done_preds)
