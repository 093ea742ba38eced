-- The version valid on {{as_of}} of the history as of {{member_day}}.
WITH {{include cte_history}}
SELECT uid, dn, paymoney, vip_level, start_time FROM history
WHERE start_time <= '{{as_of}}' AND '{{as_of}}' < end_time
