-- The five quiz dimensions of day {{day}} with all their columns.
{{include cte_line_loads}},
d_chapter AS (
SELECT c.chapterid, c.chapterlistid, c.chaptername, c.sequence, c.showstatus, c.showstatus AS status,
       c.creator AS chapter_creator, c.createtime AS chapter_createtime, c.courseid AS chapter_courseid, c.chapternum,
       cl.chapterallnum, c.outchapterid, cl.chapterlistname, p.pointid, pq.questionid, pq.questype, p.pointname,
       p.pointyear, p.chapter, p.excisenum, p.pointlistid, p.pointdescribe, p.pointlevel, p.typelist,
       p.score AS point_score, p.thought, p.remid, p.pointnamelist, p.typelistids, p.pointlist, c.dt, c.dn
FROM chapters c
JOIN chapter_lists cl ON cl.chapterlistid = c.chapterlistid AND cl.dn = c.dn AND cl.dt = c.dt
JOIN points p ON p.chapterid = c.chapterid AND p.dn = c.dn AND p.dt = c.dt
JOIN point_questions pq ON pq.pointid = p.pointid AND pq.dn = c.dn AND pq.dt = c.dt
WHERE c.dt = '{{day}}'
),
d_course AS (
SELECT sc.sitecourseid, sc.siteid, sc.courseid, sc.sitecoursename, sc.coursechapter, sc.sequence, sc.status,
       sc.creator AS sitecourse_creator, sc.createtime AS sitecourse_createtime, sc.helppaperstatus, sc.servertype,
       sc.boardid, sc.showstatus, co.majorid, co.coursename, co.isadvc, co.chapterlistid, co.pointlistid,
       cs.courseeduid, cs.edusubjectid, sc.dt, sc.dn
FROM site_courses sc
JOIN courses co ON co.courseid = sc.courseid AND co.dn = sc.dn AND co.dt = sc.dt
JOIN course_subjects cs ON cs.courseid = sc.courseid AND cs.dn = sc.dn AND cs.dt = sc.dt
WHERE sc.dt = '{{day}}'
),
d_major AS (
SELECT m.majorid, m.businessid, m.siteid, m.majorname, m.shortname, m.status, m.sequence,
       m.creator AS major_creator, m.createtime AS major_createtime, b.businessname, w.sitename, w.domain,
       w.multicastserver, w.templateserver, w.multicastgateway, w.multicastport, m.dt, m.dn
FROM majors m
JOIN quiz_websites w ON w.siteid = m.siteid AND w.dn = m.dn AND w.dt = m.dt
JOIN businesses b ON b.businessid = m.businessid AND b.dn = m.dn AND b.dt = m.dt
WHERE m.dt = '{{day}}'
),
d_paper AS (
SELECT pv.paperviewid, pv.paperid, pv.paperviewname, pv.paperparam, pv.openstatus, pv.explainurl, pv.iscontest,
       pv.contesttime, pv.conteststarttime, pv.contestendtime, pv.contesttimelimit, pv.dayiid, pv.status,
       pv.creator AS paper_view_creator, pv.createtime AS paper_view_createtime, pv.paperviewcatid, pv.modifystatus,
       pv.description, pv.paperuse, pv.paperdifficult, pv.testreport, pv.paperuseshow, cp.centerid, cp.sequence,
       ce.centername, ce.centeryear, ce.centertype, ce.provideuser, ce.centerviewtype, ce.stage, pa.papercatid,
       pa.courseid, pa.paperyear, pa.suitnum, pa.papername, pa.totalscore, pa.chapterid, pa.chapterlistid, pv.dt, pv.dn
FROM paper_views pv
LEFT JOIN center_papers cp ON cp.paperviewid = pv.paperviewid AND cp.dn = pv.dn AND cp.dt = pv.dt
LEFT JOIN centers ce ON ce.centerid = cp.centerid AND ce.dn = pv.dn AND ce.dt = pv.dt
JOIN papers pa ON pa.paperid = pv.paperid AND pa.dn = pv.dn AND pa.dt = pv.dt
WHERE pv.dt = '{{day}}'
),
d_question AS (
SELECT q.questionid, q.parentid, q.questypeid, q.quesviewtype, q.content, q.answer, q.analysis, q.limitminute,
       q.score, q.splitscore, q.status, q.optnum, q.lecture, q.creator, q.createtime, q.modifystatus, q.attanswer,
       q.questag, q.vanalysisaddr, q.difficulty, q.quesskill, q.vdeoaddr, qt.viewtypename, qt.description,
       qt.papertypename, qt.remark, qt.splitscoretype, q.dt, q.dn
FROM questions q JOIN question_types qt ON qt.questypeid = q.questypeid AND qt.dn = q.dn AND qt.dt = q.dt
WHERE q.dt = '{{day}}'
)
