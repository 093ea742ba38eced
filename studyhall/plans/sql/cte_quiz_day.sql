-- The five quiz dimensions of day {{day}} and the fanned-out base rows: every
-- answer of the day joined (inner, within the site) to every matching row of
-- each dimension, exactly as the wide answer detail.
{{include cte_line_loads}},
{{include cte_answers}},
dim_chapter AS (
  SELECT c.chapterid, c.chaptername, p.pointname, pq.questionid AS pq_questionid, c.dn
  FROM chapters c
  JOIN chapter_lists cl ON cl.chapterlistid = c.chapterlistid AND cl.dn = c.dn AND cl.dt = c.dt
  JOIN points p ON p.chapterid = c.chapterid AND p.dn = c.dn AND p.dt = c.dt
  JOIN point_questions pq ON pq.pointid = p.pointid AND pq.dn = c.dn AND pq.dt = c.dt
  WHERE c.dt = '{{day}}'
),
dim_course AS (
  SELECT sc.sitecourseid, sc.sitecoursename, co.coursename, sc.dn
  FROM site_courses sc
  JOIN courses co ON co.courseid = sc.courseid AND co.dn = sc.dn AND co.dt = sc.dt
  JOIN course_subjects cs ON cs.courseid = sc.courseid AND cs.dn = sc.dn AND cs.dt = sc.dt
  WHERE sc.dt = '{{day}}'
),
dim_major AS (
  SELECT m.majorid, m.majorname, m.shortname, m.dn
  FROM majors m
  JOIN quiz_websites w ON w.siteid = m.siteid AND w.dn = m.dn AND w.dt = m.dt
  JOIN businesses b ON b.businessid = m.businessid AND b.dn = m.dn AND b.dt = m.dt
  WHERE m.dt = '{{day}}'
),
dim_paper AS (
  SELECT pv.paperviewid, pv.paperviewname, pa.papername, pv.dn
  FROM paper_views pv
  LEFT JOIN center_papers cp ON cp.paperviewid = pv.paperviewid AND cp.dn = pv.dn AND cp.dt = pv.dt
  LEFT JOIN centers ce ON ce.centerid = cp.centerid AND ce.dn = pv.dn AND ce.dt = pv.dt
  JOIN papers pa ON pa.paperid = pv.paperid AND pa.dn = pv.dn AND pa.dt = pv.dt
  WHERE pv.dt = '{{day}}'
),
dim_question AS (
  SELECT q.questionid, q.dn
  FROM questions q
  JOIN question_types qt ON qt.questypeid = q.questypeid AND qt.dn = q.dn AND qt.dt = q.dt
  WHERE q.dt = '{{day}}'
),
base AS (
  SELECT a.userid, a.paperviewid, p.paperviewname, a.questionid, a.score, a.spendtime,
         a.question_answer, ch.chaptername, ch.pointname, co.sitecoursename, co.coursename,
         mj.majorname, mj.shortname, p.papername, a.dt, a.dn
  FROM answers a
  JOIN dim_course co ON co.sitecourseid = a.sitecourseid AND co.dn = a.dn
  JOIN dim_chapter ch ON ch.chapterid = a.chapterid AND ch.dn = a.dn
  JOIN dim_major mj ON mj.majorid = a.majorid AND mj.dn = a.dn
  JOIN dim_paper p ON p.paperviewid = a.paperviewid AND p.dn = a.dn
  JOIN dim_question q ON q.questionid = a.questionid AND q.dn = a.dn
  WHERE a.dt = '{{day}}'
)
