-- The payment history written by the member day run of {{member_day}}.
WITH {{include cte_history}}
SELECT uid, paymoney, vip_level, start_time, end_time, dn FROM history
