-- Members, payers and revenue per advert and site.
WITH {{include cte_distinct_payments}},
r AS (SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY dt DESC, _line DESC) AS rn FROM members_lines),
m AS (
  SELECT ad_id, dn, (SELECT sum(amount) FROM dpay p WHERE p.uid = r.uid AND p.dn = r.dn) AS amount FROM r WHERE rn = 1
)
SELECT ad_id, dn, (SELECT min(adname) FROM ads a WHERE a.adid = m.ad_id AND a.dn = m.dn) AS adname,
       count(*) AS members, count(amount) AS payers, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,4)) AS revenue
FROM m GROUP BY ad_id, dn
