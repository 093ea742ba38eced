-- Members with no registration of the same uid on the same site.
WITH {{include cte_line_loads}}
SELECT DISTINCT m.uid, m.dn FROM members m
WHERE NOT EXISTS (SELECT 1 FROM registrations r WHERE r.uid = m.uid AND r.dn = m.dn)
