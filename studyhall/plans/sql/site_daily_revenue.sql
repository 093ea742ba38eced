-- Payments, payers, revenue and unreadable amounts per day and site.
WITH {{include cte_distinct_payments}}
SELECT dt, dn, CAST(count(amount) AS BIGINT) AS payments,
       CAST(count(DISTINCT CASE WHEN amount IS NOT NULL THEN uid END) AS BIGINT) AS payers,
       CAST(sum(amount) AS DECIMAL(20,4)) AS revenue,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS bad
FROM dpay GROUP BY dt, dn
