-- Done-list values equal to no predicate id of the triples or the dictionary, with their line counts.
SELECT value, count(*)::BIGINT AS lines
FROM done_preds
WHERE value NOT IN (SELECT pred FROM vp_triples UNION SELECT pred FROM pred_dict)
GROUP BY value
