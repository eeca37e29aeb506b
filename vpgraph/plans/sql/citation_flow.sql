-- Citations (:cites) between the organisations that employ (:employer) the authors (:author) of papers.
WITH e AS (SELECT DISTINCT pred, sub, obj FROM vp_triples WHERE sub IS NOT NULL AND obj IS NOT NULL),
o AS (SELECT DISTINCT a.sub AS paper, w.obj AS org FROM e a JOIN e w ON w.sub = a.obj WHERE a.pred = ':author' AND w.pred = ':employer')
SELECT x.org AS citing_org, y.org AS cited_org, count(*) AS citations
FROM e JOIN o x ON x.paper = e.sub JOIN o y ON y.paper = e.obj WHERE e.pred = ':cites'
GROUP BY ALL
