-- Typed rows of the point_question log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM point_questions
