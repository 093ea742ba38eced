-- Typed rows of the question_type log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM question_types
