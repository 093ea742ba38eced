-- Typed rows of the center_paper log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM center_papers
