-- One profile per member and site: the row of the greatest day, then of the
-- greatest raw line.
WITH {{include cte_line_loads}},
r AS (SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY dt DESC, _line DESC) AS rn FROM members_lines)
SELECT uid, ad_id, birthday, email, fullname, iconurl, lastlogin, mailaddr, memberlevel, password, paymoney, phone,
       qq, register, regupdatetime, unitname, userip, zipcode, dt, dn
FROM r WHERE rn = 1
