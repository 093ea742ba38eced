-- Each user's total per paper view and day over the latest answer per question.
WITH {{include cte_answers}},
latest AS (
  SELECT *, row_number() OVER (PARTITION BY userid, paperviewid, questionid, dt, dn
                               ORDER BY lasttime DESC NULLS LAST, score DESC NULLS LAST, question_answer DESC) AS rn
  FROM answers_distinct
),
t AS (
  SELECT userid, paperviewid, dt, dn, CAST(count(*) AS BIGINT) AS questions,
         CAST(sum(score) AS DECIMAL(20,1)) AS totalscore,
         CAST(count(*) FILTER (WHERE question_answer = 1) AS BIGINT) AS rightcount
  FROM latest WHERE rn = 1 GROUP BY userid, paperviewid, dt, dn
)
SELECT userid, paperviewid, questions, totalscore, rightcount, totalscore >= 60 AS passed, dt, dn FROM t
