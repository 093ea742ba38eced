-- Typed rows of the qz_website log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM quiz_websites
