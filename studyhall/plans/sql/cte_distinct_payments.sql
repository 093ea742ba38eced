-- Accepted payment lines, identical raw lines counted once, with the amount.
{{include cte_line_loads}},
dpay AS (
  SELECT *, TRY_CAST(regexp_replace(paymoney, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(10,4)) AS amount
  FROM (SELECT DISTINCT ON (_line) * FROM payments_lines) d
)
