-- Wide answer detail of day {{day}}: every answer joined (inner, within the site)
-- to every matching course, chapter, major, paper and question dimension row,
-- the chapter rows also matching the answer's question.
WITH {{include cte_dimensions}}, {{include cte_answers}}
SELECT a.userid,
       co.courseid,
       a.questionid,
       a.useranswer,
       a.istrue,
       a.lasttime,
       a.opertype,
       pa.paperid,
       a.spendtime,
       a.chapterid,
       ch.chaptername,
       ch.chapternum,
       ch.chapterallnum,
       ch.outchapterid,
       ch.chapterlistname,
       ch.pointid,
       ch.questype,
       ch.pointyear,
       ch.chapter,
       ch.pointname,
       ch.excisenum,
       ch.pointdescribe,
       ch.pointlevel,
       ch.typelist,
       ch.point_score,
       ch.thought,
       ch.remid,
       ch.pointnamelist,
       ch.typelistids,
       ch.pointlist,
       a.sitecourseid,
       co.siteid,
       co.sitecoursename,
       co.coursechapter,
       co.sequence AS course_sequence,
       co.status AS course_status,
       co.sitecourse_creator AS course_creator,
       co.sitecourse_createtime AS course_createtime,
       co.servertype,
       co.helppaperstatus,
       co.boardid,
       co.showstatus,
       a.majorid,
       co.coursename,
       co.isadvc,
       ch.chapterlistid,
       ch.pointlistid,
       co.courseeduid,
       co.edusubjectid,
       mj.businessid,
       mj.majorname,
       mj.shortname,
       mj.status AS major_status,
       mj.sequence AS major_sequence,
       mj.major_creator,
       mj.major_createtime,
       mj.businessname,
       mj.sitename,
       mj.domain,
       mj.multicastserver,
       mj.templateserver,
       mj.multicastgateway,
       mj.multicastport,
       a.paperviewid,
       pa.paperviewname,
       pa.paperparam,
       pa.openstatus,
       pa.explainurl,
       pa.iscontest,
       pa.contesttime,
       pa.conteststarttime,
       pa.contestendtime,
       pa.contesttimelimit,
       pa.dayiid,
       pa.status AS paper_status,
       pa.paper_view_creator,
       pa.paper_view_createtime,
       pa.paperviewcatid,
       pa.modifystatus,
       pa.description,
       pa.paperuse,
       pa.testreport,
       pa.centerid,
       pa.sequence AS paper_sequence,
       pa.centername,
       pa.centeryear,
       pa.centertype,
       pa.provideuser,
       pa.centerviewtype,
       pa.stage AS paper_stage,
       pa.papercatid,
       pa.paperyear,
       pa.suitnum,
       pa.papername,
       pa.totalscore,
       qu.parentid AS question_parentid,
       qu.questypeid,
       qu.quesviewtype,
       qu.content AS question_content,
       qu.answer AS question_answer,
       qu.analysis AS question_analysis,
       qu.limitminute AS question_limitminute,
       a.score,
       qu.splitscore,
       qu.lecture,
       qu.creator AS question_creator,
       qu.createtime AS question_createtime,
       qu.modifystatus AS question_modifystatus,
       qu.attanswer AS question_attanswer,
       qu.questag AS question_questag,
       qu.vanalysisaddr AS question_vanalysisaddr,
       qu.difficulty AS question_difficulty,
       qu.quesskill,
       qu.vdeoaddr,
       qu.description AS question_description,
       qu.splitscoretype AS question_splitscoretype,
       a.question_answer AS user_question_answer,
       a.dt,
       a.dn
FROM answers a
JOIN d_course co ON co.sitecourseid = a.sitecourseid AND co.dn = a.dn
JOIN d_chapter ch ON ch.chapterid = a.chapterid AND ch.dn = a.dn AND ch.questionid = a.questionid
JOIN d_major mj ON mj.majorid = a.majorid AND mj.dn = a.dn
JOIN d_paper pa ON pa.paperviewid = a.paperviewid AND pa.dn = a.dn
JOIN d_question qu ON qu.questionid = a.questionid AND qu.dn = a.dn
WHERE a.dt = '{{day}}'
