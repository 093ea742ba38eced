-- Typed rows of the center log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM centers
