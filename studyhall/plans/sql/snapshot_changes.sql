-- Ids gone from and added to the next loaded day of each quiz dimension log and site.
WITH {{include cte_line_loads}},
ids AS (
  SELECT DISTINCT 'chapter' AS log, dn, dt, chapterid AS id FROM chapters
  UNION SELECT DISTINCT 'chapter_list', dn, dt, chapterlistid FROM chapter_lists
  UNION SELECT DISTINCT 'point', dn, dt, pointid FROM points
  UNION SELECT DISTINCT 'point_question', dn, dt, pointid FROM point_questions
  UNION SELECT DISTINCT 'site_course', dn, dt, sitecourseid FROM site_courses
  UNION SELECT DISTINCT 'course', dn, dt, courseid FROM courses
  UNION SELECT DISTINCT 'course_edusubject', dn, dt, courseeduid FROM course_subjects
  UNION SELECT DISTINCT 'qz_website', dn, dt, siteid FROM quiz_websites
  UNION SELECT DISTINCT 'major', dn, dt, majorid FROM majors
  UNION SELECT DISTINCT 'business', dn, dt, businessid FROM businesses
  UNION SELECT DISTINCT 'paper_view', dn, dt, paperviewid FROM paper_views
  UNION SELECT DISTINCT 'center_paper', dn, dt, paperviewid FROM center_papers
  UNION SELECT DISTINCT 'paper', dn, dt, paperid FROM papers
  UNION SELECT DISTINCT 'center', dn, dt, centerid FROM centers
  UNION SELECT DISTINCT 'question', dn, dt, questionid FROM questions
  UNION SELECT DISTINCT 'question_type', dn, dt, quesviewtype FROM question_types
),
days AS (SELECT DISTINCT log, dt FROM ids),
pairs AS (SELECT log, dt AS e, lead(dt) OVER (PARTITION BY log ORDER BY dt) AS f FROM days),
frame AS (SELECT DISTINCT p.log, s.dn, p.e, p.f FROM pairs p JOIN (SELECT DISTINCT log, dn FROM ids) s ON s.log = p.log WHERE p.f IS NOT NULL)
SELECT fr.log, fr.dn, fr.f AS dt,
       CAST((SELECT count(*) FROM ids a WHERE a.log = fr.log AND a.dn = fr.dn AND a.dt = fr.e
             AND NOT EXISTS (SELECT 1 FROM ids b WHERE b.log = a.log AND b.dn = a.dn AND b.dt = fr.f AND b.id = a.id)) AS BIGINT) AS gone,
       CAST((SELECT count(*) FROM ids b WHERE b.log = fr.log AND b.dn = fr.dn AND b.dt = fr.f
             AND NOT EXISTS (SELECT 1 FROM ids a WHERE a.log = b.log AND a.dn = b.dn AND a.dt = fr.e AND a.id = b.id)) AS BIGINT) AS added
FROM frame fr
