-- Typed rows of the member_lines log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM members
