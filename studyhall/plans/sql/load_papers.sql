-- Typed rows of the paper log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM papers
