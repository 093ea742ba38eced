-- Type-2 payment history for every paying day up to {{member_day}}: cumulative
-- totals, half-open intervals, the last version open.
{{include cte_payments}},
history AS (
  SELECT uid,
         CAST(sum(paymoney) OVER (PARTITION BY uid, dn ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,4)) AS paymoney,
         vip_level,
         substring(dt, 1, 4) || '-' || substring(dt, 5, 2) || '-' || substring(dt, 7, 2) AS start_time,
         coalesce(lead(substring(dt, 1, 4) || '-' || substring(dt, 5, 2) || '-' || substring(dt, 7, 2))
                  OVER (PARTITION BY uid, dn ORDER BY dt), '9999-12-31') AS end_time,
         dn
  FROM pay_daily WHERE dt <= '{{member_day}}'
)
