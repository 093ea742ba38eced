-- Rejected lines per source and reason: all of them and the distinct ones.
WITH {{include cte_rejected}}
SELECT source, reason, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines
FROM rejected GROUP BY source, reason
