-- Members with one of the three greatest totals of a paper, day and site.
WITH scores AS ({{include user_paper_scores}}),
r AS (SELECT *, dense_rank() OVER (PARTITION BY paperviewid, dt, dn ORDER BY totalscore DESC) AS place FROM scores WHERE totalscore IS NOT NULL)
SELECT paperviewid, userid, CAST(place AS INTEGER) AS place, totalscore, questions, dt, dn FROM r WHERE place <= 3
