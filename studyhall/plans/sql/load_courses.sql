-- Typed rows of the course log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM courses
