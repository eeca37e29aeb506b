-- The ten nodes with the most incoming distinct edges per predicate, ties by smaller id.
WITH e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
i AS (SELECT pred, obj AS id, count(*) AS in_deg FROM e GROUP BY pred, obj),
r AS (SELECT pred, row_number() OVER (PARTITION BY pred ORDER BY in_deg DESC, id ASC) AS rank, id, in_deg FROM i)
SELECT pred, rank::INT AS rank, id::BIGINT AS id, in_deg::BIGINT AS in_deg FROM r WHERE rank <= 10
