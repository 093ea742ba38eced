-- Payments with the amount read as decimal(10,4) (NULL when not a number), and
-- per member and day the total joined to VIP levels (inner, k matches count k
-- times) with the greatest VIP level.
{{include cte_line_loads}},
pay AS (
  SELECT *, TRY_CAST(regexp_replace(paymoney, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(10,4)) AS amount
  FROM payments
),
pay_daily AS (
  SELECT p.uid, p.dn, p.dt, CAST(sum(p.amount) AS DECIMAL(20,4)) AS paymoney, max(v.vip_level) AS vip_level
  FROM pay p JOIN vip_levels v ON v.vip_id = p.vip_id AND v.dn = p.dn
  GROUP BY p.uid, p.dn, p.dt
)
