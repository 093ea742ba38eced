-- Every typed answer row, repeats kept.
WITH {{include cte_answers}}
SELECT * FROM answers
