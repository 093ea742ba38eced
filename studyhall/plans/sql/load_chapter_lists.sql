-- Typed rows of the chapter_list log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM chapter_lists
