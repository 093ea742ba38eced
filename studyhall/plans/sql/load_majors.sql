-- Typed rows of the major log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM majors
