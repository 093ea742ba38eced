-- Typed rows of the point log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM points
