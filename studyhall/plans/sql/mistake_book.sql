-- Questions whose latest answer by a member is wrong, with the newest right answer.
WITH {{include cte_line_loads}},
a AS (SELECT DISTINCT * FROM answer_log WHERE question_answer IN (0, 1)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY userid, questionid, dn ORDER BY lasttime DESC NULLS LAST, question_answer DESC) AS n,
         count(*) OVER (PARTITION BY userid, questionid, dn) AS tries,
         count(*) FILTER (WHERE question_answer = 0) OVER (PARTITION BY userid, questionid, dn) AS wrongcount
  FROM a
),
q AS (
  SELECT questionid, dn, answer,
         row_number() OVER (PARTITION BY questionid, dn ORDER BY dt DESC NULLS LAST, answer NULLS LAST) AS n
  FROM questions
)
SELECT r.userid, r.questionid, r.dn, r.tries, r.wrongcount, r.lasttime, q.answer AS rightanswer
FROM r LEFT JOIN q ON q.questionid = r.questionid AND q.dn = r.dn AND q.n = 1
WHERE r.n = 1 AND r.question_answer = 0
