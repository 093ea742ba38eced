-- Typed rows of the website log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM member_sites
