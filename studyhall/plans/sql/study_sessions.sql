-- Answers of each member and site, split at pauses of more than 30 minutes.
WITH a AS (
  SELECT *, try_strptime(lasttime, '%Y-%m-%d %H:%M:%S') AS t
  FROM (SELECT DISTINCT * FROM answer_log) d
  WHERE regexp_full_match(lasttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
b AS (
  SELECT *, coalesce(epoch(t) - epoch(lag(t) OVER (PARTITION BY userid, dn ORDER BY t)) > 1800, true) AS opens
  FROM a WHERE t IS NOT NULL
),
s AS (
  SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY userid, dn ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM b
)
SELECT userid, dn, min(lasttime) AS start_time, max(lasttime) AS end_time,
       CAST(max(epoch(t)) - min(epoch(t)) AS BIGINT) AS seconds, CAST(count(*) AS BIGINT) AS answers,
       CAST(count(DISTINCT questionid) AS BIGINT) AS questions,
       CAST(count(*) FILTER (WHERE question_answer = 1) AS BIGINT) AS rightcount
FROM s GROUP BY userid, dn, session
