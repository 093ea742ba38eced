-- Chapter dimension of {{day}}: chapter, chapter list, points and point-questions (inner).
WITH {{include cte_line_loads}}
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
