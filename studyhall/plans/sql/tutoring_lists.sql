-- Members who failed a paper, weakest first, in lists of fifty.
WITH scores AS ({{include user_paper_scores}}),
p AS (
  SELECT *, (row_number() OVER (PARTITION BY paperviewid, dt, dn ORDER BY totalscore, userid) - 1) // 50 + 1 AS list_no
  FROM scores WHERE totalscore < 60
)
SELECT paperviewid, list_no, count(*) AS members, min(totalscore) AS lowscore, max(totalscore) AS highscore,
       string_agg(CAST(userid AS VARCHAR), ',' ORDER BY totalscore, userid) AS userids, dt, dn
FROM p GROUP BY paperviewid, list_no, dt, dn
