-- Typed rows of the business log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM businesses
