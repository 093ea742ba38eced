-- Rows below and at or above 60 per paper of day {{day}}.
{{include cte_quiz_day}},
pass_counts AS (
  SELECT paperviewid, paperviewname, dt, dn,
         CAST(count(*) FILTER (WHERE score < 60) AS BIGINT) AS unpasscount,
         CAST(count(*) FILTER (WHERE score >= 60) AS BIGINT) AS passcount
  FROM base GROUP BY paperviewid, paperviewname, dt, dn
)
