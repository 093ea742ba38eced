-- Distinct answer rows logged one or more days after their valid answer time.
WITH d AS (
  SELECT dt, dn, datediff('day', CAST(try_strptime(lasttime, '%Y-%m-%d %H:%M:%S') AS DATE),
                          CAST(try_strptime(dt, '%Y%m%d') AS DATE)) AS days_late
  FROM (SELECT DISTINCT * FROM answer_log) a
)
SELECT dt, dn, CAST(days_late AS INTEGER) AS days_late, CAST(count(*) AS BIGINT) AS answers
FROM d WHERE days_late >= 1 GROUP BY dt, dn, days_late
