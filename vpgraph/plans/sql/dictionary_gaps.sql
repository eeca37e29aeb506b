-- Ids with rows but no dictionary entry, and dictionary ids without rows.
SELECT pred, 'NO_ENTRY' AS gap FROM (SELECT DISTINCT pred FROM vp_triples) WHERE pred NOT IN (SELECT pred FROM pred_dict)
UNION ALL
SELECT pred, 'NO_ROWS' AS gap FROM (SELECT DISTINCT pred FROM pred_dict) WHERE pred NOT IN (SELECT pred FROM vp_triples)
