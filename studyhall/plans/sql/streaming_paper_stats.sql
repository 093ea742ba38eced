-- Answers, scored rows, score sum and right answers per paper view and day, repeats counted.
WITH {{include cte_answers}}
SELECT paperviewid, CAST(count(*) AS BIGINT) AS answers, CAST(count(score) AS BIGINT) AS scored,
       CAST(sum(score) AS DECIMAL(20,1)) AS scoresum,
       CAST(count(*) FILTER (WHERE question_answer = 1) AS BIGINT) AS rightcount, dt, dn
FROM answers GROUP BY paperviewid, dt, dn
