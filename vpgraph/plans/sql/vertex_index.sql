-- Dense 0-based node index per predicate, ascending id order.
WITH e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
n AS (SELECT pred, sub AS id FROM e UNION SELECT pred, obj FROM e)
SELECT pred, id::BIGINT AS id, (row_number() OVER (PARTITION BY pred ORDER BY id) - 1)::BIGINT AS idx FROM n
