-- Registrations and distinct members per site and decoded source.
WITH {{include cte_line_loads}}
SELECT dn, regsourcename, CAST(count(*) AS BIGINT) AS registrations, CAST(count(DISTINCT uid) AS BIGINT) AS members
FROM registrations GROUP BY dn, regsourcename
