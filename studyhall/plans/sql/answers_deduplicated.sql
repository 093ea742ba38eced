-- One row per distinct answer-log row (NULL equal to NULL) with its copy count.
SELECT userid, paperviewid, chapterid, sitecourseid, questionid, majorid, useranswer, istrue, lasttime, opertype,
       paperid, spendtime, score, question_answer, dt, dn, CAST(count(*) AS BIGINT) AS copies
FROM answer_log
GROUP BY ALL
