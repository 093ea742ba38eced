-- Typed rows of the reg_lines log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM registrations
