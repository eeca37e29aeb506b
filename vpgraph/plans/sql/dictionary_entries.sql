-- The predicate dictionary as stored.
SELECT pred, name FROM pred_dict
