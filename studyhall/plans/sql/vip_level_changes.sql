-- Versions whose VIP level differs from the member's previous version.
WITH {{include cte_history}},
w AS (
  SELECT uid, dn, start_time, lag(vip_level) OVER (PARTITION BY uid, dn ORDER BY start_time) AS old_level,
         vip_level AS new_level, row_number() OVER (PARTITION BY uid, dn ORDER BY start_time) AS n
  FROM history
)
SELECT uid, dn, start_time, old_level, new_level FROM w
WHERE n > 1 AND old_level IS DISTINCT FROM new_level
