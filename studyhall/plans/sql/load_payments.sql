-- Typed rows of the payment_lines log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM payments
