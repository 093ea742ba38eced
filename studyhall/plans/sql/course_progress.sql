-- Chapters begun by each member, out of those in the site's newest snapshot, per course.
WITH {{include cte_line_loads}},
c AS (
  SELECT DISTINCT courseid, chapterid, dn FROM chapters x
  WHERE dt = (SELECT max(dt) FROM chapters y WHERE y.dn = x.dn)
),
n AS (SELECT courseid, dn, count(*) AS chapters FROM c GROUP BY courseid, dn),
b AS (
  SELECT a.userid, c.courseid, c.dn, count(DISTINCT c.chapterid) AS begun
  FROM answer_log a JOIN c ON a.chapterid = c.chapterid AND a.dn = c.dn GROUP BY a.userid, c.courseid, c.dn
)
SELECT b.userid, b.courseid, b.dn, begun, chapters,
       CAST(((200 * begun + chapters) // (2 * chapters)) / 100.0 AS DECIMAL(4,2)) AS share
FROM b JOIN n ON b.courseid = n.courseid AND b.dn = n.dn
