-- Answers, right, wrong and right rate per chapter, day and site (distinct rows).
WITH {{include cte_answers}},
c AS (
  SELECT chapterid, dt, dn, CAST(count(*) AS BIGINT) AS answers,
         CAST(count(*) FILTER (WHERE question_answer = 1) AS BIGINT) AS rightcount,
         CAST(count(*) FILTER (WHERE question_answer = 0) AS BIGINT) AS wrongcount
  FROM answers_distinct GROUP BY chapterid, dt, dn
)
SELECT chapterid, answers, rightcount, wrongcount,
       CAST(CASE WHEN rightcount + wrongcount = 0 THEN NULL
                 ELSE ((200 * rightcount + (rightcount + wrongcount)) // (2 * (rightcount + wrongcount))) / 100.0 END AS DECIMAL(4,2)) AS rate,
       dt, dn
FROM c
