-- One row per store folder (ids of the triples or the dictionary), with whether it holds rows.
SELECT pred, pred IN (SELECT pred FROM vp_triples) AS has_rows
FROM (SELECT pred FROM vp_triples UNION SELECT pred FROM pred_dict)
