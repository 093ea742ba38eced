-- Major dimension of {{day}}: major, course website and business line (inner).
WITH {{include cte_line_loads}}
SELECT m.majorid, m.businessid, m.siteid, m.majorname, m.shortname, m.status, m.sequence,
       m.creator AS major_creator, m.createtime AS major_createtime, b.businessname, w.sitename, w.domain,
       w.multicastserver, w.templateserver, w.multicastgateway, w.multicastport, m.dt, m.dn
FROM majors m
JOIN quiz_websites w ON w.siteid = m.siteid AND w.dn = m.dn AND w.dt = m.dt
JOIN businesses b ON b.businessid = m.businessid AND b.dn = m.dn AND b.dt = m.dt
WHERE m.dt = '{{day}}'
