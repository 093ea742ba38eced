-- Typed rows of the vip_level log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM vip_levels
