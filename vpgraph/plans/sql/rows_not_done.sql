-- Triples of predicates the done-list does not name (exact text).
SELECT pred, sub::BIGINT AS sub, obj::BIGINT AS obj FROM vp_triples
WHERE pred NOT IN (SELECT value FROM done_preds)
