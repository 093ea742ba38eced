-- Payments whose VIP level id has no VIP level on the same site.
WITH {{include cte_distinct_payments}}
SELECT dn, vip_id, CAST(count(*) AS BIGINT) AS payments, CAST(sum(amount) AS DECIMAL(20,4)) AS amount
FROM dpay p WHERE NOT EXISTS (SELECT 1 FROM vip_levels v WHERE v.vip_id = p.vip_id AND v.dn = p.dn)
GROUP BY dn, vip_id
