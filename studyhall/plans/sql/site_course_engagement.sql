-- Users, answers and time per site course and day, with the day's (least, trimmed) name.
WITH {{include cte_line_loads}}, {{include cte_answers}},
names AS (
  SELECT sitecourseid, dt, dn, min(regexp_replace(sitecoursename, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS sitecoursename
  FROM site_courses GROUP BY sitecourseid, dt, dn
),
c AS (
  SELECT sitecourseid, dt, dn, CAST(count(DISTINCT userid) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS answers,
         CAST(sum(spendtime) AS BIGINT) AS spendtime
  FROM answers_distinct GROUP BY sitecourseid, dt, dn
)
SELECT c.sitecourseid, n.sitecoursename, c.users, c.answers, c.spendtime, c.dt, c.dn
FROM c LEFT JOIN names n ON n.sitecourseid = c.sitecourseid AND n.dt = c.dt AND n.dn = c.dn
