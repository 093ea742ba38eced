-- Chosen options per question, with the mean right share of their members on other questions.
WITH a AS (
  SELECT userid, dn, questionid, question_answer AS flag,
         array_to_string(list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(useranswer, ''), ','),
           lambda p: regexp_replace(p, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), lambda p: p <> ''))), ',') AS options
  FROM (SELECT DISTINCT * FROM answer_log WHERE question_answer IN (0, 1))
),
m AS (SELECT userid, dn, count(*) AS n, sum(flag) AS r FROM a GROUP BY ALL),
h AS (SELECT userid, dn, questionid, count(*) AS n, sum(flag) AS r FROM a GROUP BY ALL),
s AS (
  SELECT a.*, CASE WHEN m.n > h.n THEN CAST(m.r - h.r AS DOUBLE) / (m.n - h.n) END AS strength
  FROM a JOIN m USING (userid, dn) JOIN h USING (userid, dn, questionid)
),
t AS (SELECT questionid, dn, count(*) AS total FROM a GROUP BY ALL),
g AS (SELECT questionid, dn, options, count(*) AS answers, CAST(sum(flag) AS BIGINT) AS rightcount, avg(strength) AS strength FROM s GROUP BY ALL)
SELECT questionid, dn, options, answers, rightcount,
       CAST(floor((answers * 200 + total) // (2 * total)) / 100 AS DECIMAL(4,2)) AS share, strength
FROM g JOIN t USING (questionid, dn)
