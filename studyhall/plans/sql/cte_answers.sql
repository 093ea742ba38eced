-- Typed answers: ids and counts NULL -> 0, score trimmed and rounded half up
-- to one place (NULL when not a number).  answers keeps repeated rows;
-- answers_distinct counts identical raw rows once.
answers AS (
  SELECT coalesce(userid, 0) AS userid, coalesce(paperviewid, 0) AS paperviewid,
         coalesce(chapterid, 0) AS chapterid, coalesce(sitecourseid, 0) AS sitecourseid,
         coalesce(questionid, 0) AS questionid, coalesce(majorid, 0) AS majorid,
         useranswer, istrue, lasttime, opertype, coalesce(paperid, 0) AS paperid,
         coalesce(spendtime, 0) AS spendtime,
         TRY_CAST(regexp_replace(score, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(10,1)) AS score,
         coalesce(question_answer, 0) AS question_answer, dt, dn
  FROM answer_log
),
answers_distinct AS (
  SELECT coalesce(userid, 0) AS userid, coalesce(paperviewid, 0) AS paperviewid,
         coalesce(chapterid, 0) AS chapterid, coalesce(sitecourseid, 0) AS sitecourseid,
         coalesce(questionid, 0) AS questionid, coalesce(majorid, 0) AS majorid,
         useranswer, istrue, lasttime, opertype, coalesce(paperid, 0) AS paperid,
         coalesce(spendtime, 0) AS spendtime,
         TRY_CAST(regexp_replace(score, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(10,1)) AS score,
         coalesce(question_answer, 0) AS question_answer, dt, dn
  FROM (SELECT DISTINCT * FROM answer_log) d
)
