-- Accuracy per knowledge point through each day's distinct point-question links.
WITH {{include cte_line_loads}}, {{include cte_answers}},
links AS (SELECT DISTINCT pointid, questionid, dt, dn FROM point_questions),
c AS (
  SELECT l.pointid, a.dt, a.dn, CAST(count(*) AS BIGINT) AS answers,
         CAST(count(*) FILTER (WHERE question_answer = 1) AS BIGINT) AS rightcount,
         CAST(count(*) FILTER (WHERE question_answer = 0) AS BIGINT) AS wrongcount
  FROM answers_distinct a JOIN links l ON l.questionid = a.questionid AND l.dt = a.dt AND l.dn = a.dn
  GROUP BY l.pointid, a.dt, a.dn
)
SELECT pointid, answers, rightcount, wrongcount,
       CAST(CASE WHEN rightcount + wrongcount = 0 THEN NULL
                 ELSE ((200 * rightcount + (rightcount + wrongcount)) // (2 * (rightcount + wrongcount))) / 100.0 END AS DECIMAL(4,2)) AS rate,
       dt, dn
FROM c
