-- Non-null dictionary names held by two or more ids, with the ids sorted as text.
SELECT name, list_sort(list(pred)) AS ids FROM pred_dict WHERE name IS NOT NULL
GROUP BY name HAVING count(*) > 1
