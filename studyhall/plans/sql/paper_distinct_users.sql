-- Distinct users and distinct answer rows per paper view, day and site.
WITH {{include cte_answers}}
SELECT paperviewid, CAST(count(DISTINCT userid) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS answers, dt, dn
FROM answers_distinct GROUP BY paperviewid, dt, dn
