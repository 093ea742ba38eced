-- Course dimension of {{day}}: site course, course and subject (inner).
WITH {{include cte_line_loads}}
SELECT sc.sitecourseid, sc.siteid, sc.courseid, sc.sitecoursename, sc.coursechapter, sc.sequence, sc.status,
       sc.creator AS sitecourse_creator, sc.createtime AS sitecourse_createtime, sc.helppaperstatus, sc.servertype,
       sc.boardid, sc.showstatus, co.majorid, co.coursename, co.isadvc, co.chapterlistid, co.pointlistid,
       cs.courseeduid, cs.edusubjectid, sc.dt, sc.dn
FROM site_courses sc
JOIN courses co ON co.courseid = sc.courseid AND co.dn = sc.dn AND co.dt = sc.dt
JOIN course_subjects cs ON cs.courseid = sc.courseid AND cs.dn = sc.dn AND cs.dt = sc.dt
WHERE sc.dt = '{{day}}'
