-- The five lowest right rates per paper view, day and site (dense rank).
WITH {{include cte_answers}},
q AS (
  SELECT paperviewid, questionid, dt, dn, CAST(count(*) AS BIGINT) AS answers,
         CAST(count(*) FILTER (WHERE question_answer = 1) AS BIGINT) AS r
  FROM answers_distinct WHERE question_answer IN (0, 1) GROUP BY paperviewid, questionid, dt, dn
),
rated AS (SELECT *, CAST(((200 * r + answers) // (2 * answers)) / 100.0 AS DECIMAL(4,2)) AS rate FROM q),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY paperviewid, dt, dn ORDER BY rate) AS rk FROM rated)
SELECT paperviewid, questionid, answers, rate, CAST(rk AS INTEGER) AS rk, dt, dn FROM ranked WHERE rk <= 5
