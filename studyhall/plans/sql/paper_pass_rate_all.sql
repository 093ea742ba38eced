-- As paper_pass_rate, keeping every paper with at least one scored row.
WITH {{include cte_pass_counts}}
SELECT paperviewid, paperviewname, unpasscount, passcount,
       CAST(((200 * passcount + (unpasscount + passcount)) // (2 * (unpasscount + passcount))) / 100.0 AS DECIMAL(4,2)) AS rate,
       dt, dn
FROM pass_counts WHERE unpasscount + passcount > 0
