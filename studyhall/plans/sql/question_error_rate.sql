-- Share wrong per question of day {{day}}, most errors first.
WITH {{include cte_question_counts}}
SELECT questionid, errorcount, rightcount,
       CAST(((200 * errorcount + (errorcount + rightcount)) // (2 * (errorcount + rightcount))) / 100.0 AS DECIMAL(4,2)) AS rate,
       dt, dn
FROM question_counts WHERE errorcount > 0 AND rightcount > 0
ORDER BY errorcount DESC
