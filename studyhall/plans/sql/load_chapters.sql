-- Typed rows of the chapter log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM chapters
