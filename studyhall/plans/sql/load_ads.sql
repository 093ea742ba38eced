-- Typed rows of the ad log: one per accepted line, repeats kept.
WITH {{include cte_line_loads}}
SELECT * FROM ads
