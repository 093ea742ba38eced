-- Typed rows of the question log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM questions
