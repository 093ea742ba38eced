-- Per user, day and site: answers, distinct questions, right answers, time and mean score.
WITH {{include cte_answers}},
u AS (
  SELECT userid, dt, dn, CAST(count(*) AS BIGINT) AS answers, CAST(count(DISTINCT questionid) AS BIGINT) AS questions,
         CAST(count(*) FILTER (WHERE question_answer = 1) AS BIGINT) AS rightcount,
         CAST(sum(spendtime) AS BIGINT) AS spendtime,
         CAST(sum(CAST(score * 10 AS BIGINT)) AS BIGINT) AS s10, CAST(count(score) AS BIGINT) AS ns
  FROM answers_distinct GROUP BY userid, dt, dn
)
SELECT userid, answers, questions, rightcount, spendtime,
       CAST(CASE WHEN ns = 0 THEN NULL
                 WHEN s10 < 0 THEN -((-s10 * 20 + ns) // (2 * ns)) / 100.0
                 ELSE ((s10 * 20 + ns) // (2 * ns)) / 100.0 END AS DECIMAL(12,2)) AS avgscore,
       dt, dn
FROM u
