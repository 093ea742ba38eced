-- Typed rows of the course_edusubject log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM course_subjects
