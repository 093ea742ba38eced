-- Wrong (flag 0) and right (flag 1) base rows per question of day {{day}}.
{{include cte_quiz_day}},
question_counts AS (
  SELECT questionid, dt, dn,
         CAST(count(*) FILTER (WHERE question_answer = 0) AS BIGINT) AS errorcount,
         CAST(count(*) FILTER (WHERE question_answer = 1) AS BIGINT) AS rightcount
  FROM base GROUP BY questionid, dt, dn
)
