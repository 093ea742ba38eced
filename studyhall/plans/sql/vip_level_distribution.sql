-- Open versions per site and VIP level as of {{member_day}}.
WITH {{include cte_history}}
SELECT dn, vip_level, CAST(count(*) AS BIGINT) AS members, CAST(sum(paymoney) AS DECIMAL(20,4)) AS paymoney
FROM history WHERE end_time = '9999-12-31' GROUP BY dn, vip_level
