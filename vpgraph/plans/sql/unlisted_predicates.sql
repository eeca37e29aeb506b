-- Predicate ids of the triples or the dictionary that the list does not name.
SELECT pred FROM (SELECT pred FROM vp_triples UNION SELECT pred FROM pred_dict)
WHERE pred NOT IN (SELECT value FROM done_preds)
