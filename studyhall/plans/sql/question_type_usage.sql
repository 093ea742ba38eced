-- Answers and right rate per question type (greatest type of the question that day).
WITH {{include cte_line_loads}}, {{include cte_answers}},
qt AS (SELECT questionid, dt, dn, max(questypeid) AS questypeid FROM questions GROUP BY questionid, dt, dn),
c AS (
  SELECT qt.questypeid, a.dt, a.dn, CAST(count(*) AS BIGINT) AS answers,
         CAST(count(*) FILTER (WHERE question_answer = 1) AS BIGINT) AS rightcount
  FROM answers_distinct a LEFT JOIN qt ON qt.questionid = a.questionid AND qt.dt = a.dt AND qt.dn = a.dn
  GROUP BY qt.questypeid, a.dt, a.dn
)
SELECT questypeid, answers, rightcount,
       CAST(((200 * rightcount + answers) // (2 * answers)) / 100.0 AS DECIMAL(4,2)) AS rate, dt, dn
FROM c
