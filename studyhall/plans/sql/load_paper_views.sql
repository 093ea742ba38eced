-- Typed rows of the paper_view log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM paper_views
