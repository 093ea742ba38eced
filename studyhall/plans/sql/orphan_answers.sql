-- Answers of {{day}} whose course, chapter, major, paper view or question has no row that day.
WITH {{include cte_line_loads}}, {{include cte_answers}},
a AS (SELECT * FROM answers_distinct WHERE dt = '{{day}}'),
m AS (
  SELECT dn, 'sitecourse' AS dimension, sitecourseid AS id FROM a
  WHERE NOT EXISTS (SELECT 1 FROM site_courses d WHERE d.dt = '{{day}}' AND d.sitecourseid = a.sitecourseid AND d.dn = a.dn)
  UNION ALL
  SELECT dn, 'chapter', chapterid FROM a
  WHERE NOT EXISTS (SELECT 1 FROM chapters d WHERE d.dt = '{{day}}' AND d.chapterid = a.chapterid AND d.dn = a.dn)
  UNION ALL
  SELECT dn, 'major', majorid FROM a
  WHERE NOT EXISTS (SELECT 1 FROM majors d WHERE d.dt = '{{day}}' AND d.majorid = a.majorid AND d.dn = a.dn)
  UNION ALL
  SELECT dn, 'paperview', paperviewid FROM a
  WHERE NOT EXISTS (SELECT 1 FROM paper_views d WHERE d.dt = '{{day}}' AND d.paperviewid = a.paperviewid AND d.dn = a.dn)
  UNION ALL
  SELECT dn, 'question', questionid FROM a
  WHERE NOT EXISTS (SELECT 1 FROM questions d WHERE d.dt = '{{day}}' AND d.questionid = a.questionid AND d.dn = a.dn)
)
SELECT dn, dimension, CAST(count(*) AS BIGINT) AS missing, CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM m GROUP BY dn, dimension
