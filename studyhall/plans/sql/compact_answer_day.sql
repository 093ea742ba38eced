-- The typed answers of {{day}}, repeats kept.
WITH {{include cte_answers}}
SELECT * FROM answers WHERE dt = '{{day}}'
