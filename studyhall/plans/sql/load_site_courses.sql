-- Typed rows of the site_course log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM site_courses
