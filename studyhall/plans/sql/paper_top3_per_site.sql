-- Base rows of day {{day}} holding the three highest distinct scores of their
-- paper view within their site.
WITH {{include cte_quiz_day}},
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY paperviewid, dn ORDER BY score DESC NULLS LAST) AS rk FROM base
)
SELECT userid, paperviewid, paperviewname, chaptername, pointname, sitecoursename, coursename,
       majorname, shortname, papername, score, CAST(rk AS INTEGER) AS rk, dt, dn
FROM ranked WHERE rk <= 3
