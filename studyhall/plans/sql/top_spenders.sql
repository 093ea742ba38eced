-- The ten highest cumulative totals per site among open versions (dense rank).
WITH {{include cte_history}},
r AS (
  SELECT uid, dn, paymoney, dense_rank() OVER (PARTITION BY dn ORDER BY paymoney DESC NULLS LAST) AS rk
  FROM history WHERE end_time = '9999-12-31'
)
SELECT uid, dn, paymoney, CAST(rk AS INTEGER) AS rk FROM r WHERE rk <= 10
