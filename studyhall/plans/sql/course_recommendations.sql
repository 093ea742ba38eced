-- The three courses that suit each member best, scored member by member.
WITH {{include cte_line_loads}},
s AS (SELECT DISTINCT userid, dn, sitecourseid FROM answer_log WHERE sitecourseid IS NOT NULL),
l AS (SELECT DISTINCT dn, sitecourseid FROM site_courses c WHERE dt = (SELECT max(dt) FROM site_courses d WHERE d.dn = c.dn)),
shared AS (
  SELECT a.userid, a.dn, b.userid AS otherid, count(*) AS n
  FROM s a JOIN s b ON a.dn = b.dn AND a.sitecourseid = b.sitecourseid AND a.userid <> b.userid GROUP BY ALL
),
sizes AS (SELECT dn, sitecourseid, count(*) AS members FROM s GROUP BY ALL),
scored AS (
  SELECT h.userid, h.dn, o.sitecourseid, sum(h.n) AS total
  FROM shared h JOIN s o ON o.userid = h.otherid AND o.dn = h.dn JOIN l ON l.dn = o.dn AND l.sitecourseid = o.sitecourseid
  WHERE NOT EXISTS (SELECT 1 FROM s x WHERE x.userid = h.userid AND x.dn = h.dn AND x.sitecourseid = o.sitecourseid)
  GROUP BY ALL
),
placed AS (
  SELECT userid, dn, sitecourseid, CAST(total AS DOUBLE) / members AS score,
         row_number() OVER (PARTITION BY userid, dn ORDER BY CAST(total AS DOUBLE) / members DESC, sitecourseid) AS place
  FROM scored JOIN sizes USING (dn, sitecourseid)
)
SELECT userid, dn, CAST(place AS INTEGER) AS place, sitecourseid, score FROM placed WHERE place <= 3
