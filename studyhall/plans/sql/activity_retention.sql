-- Members of each first day and site who answer again some calendar days later.
WITH a AS (
  SELECT DISTINCT userid, dn, CAST(try_strptime(dt, '%Y%m%d') AS DATE) AS day FROM answer_log
  WHERE regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
),
f AS (SELECT userid, dn, min(day) AS first FROM a GROUP BY userid, dn),
n AS (SELECT first, dn, count(*) AS cohort_size FROM f GROUP BY first, dn)
SELECT strftime(n.first, '%Y%m%d') AS cohort, n.dn, CAST(a.day - n.first AS INT) AS days_after, cohort_size,
       count(*) AS members, CAST(((200 * count(*) + cohort_size) // (2 * cohort_size)) / 100.0 AS DECIMAL(4,2)) AS rate
FROM a JOIN f ON a.userid = f.userid AND a.dn = f.dn JOIN n ON n.first = f.first AND n.dn = f.dn
GROUP BY n.first, n.dn, a.day, cohort_size
