-- The day's total and highest VIP level per member for {{member_day}}, open.
WITH {{include cte_payments}}
SELECT uid, paymoney, vip_level,
       substring(dt, 1, 4) || '-' || substring(dt, 5, 2) || '-' || substring(dt, 7, 2) AS start_time,
       '9999-12-31' AS end_time, dn
FROM pay_daily WHERE dt = '{{member_day}}'
