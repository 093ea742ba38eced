-- Question dimension of {{day}}: question and its type on questypeid (inner).
WITH {{include cte_line_loads}}
SELECT q.questionid, q.parentid, q.questypeid, q.quesviewtype, q.content, q.answer, q.analysis, q.limitminute,
       q.score, q.splitscore, q.status, q.optnum, q.lecture, q.creator, q.createtime, q.modifystatus, q.attanswer,
       q.questag, q.vanalysisaddr, q.difficulty, q.quesskill, q.vdeoaddr, qt.viewtypename, qt.description,
       qt.papertypename, qt.remark, qt.splitscoretype, q.dt, q.dn
FROM questions q JOIN question_types qt ON qt.questypeid = q.questypeid AND qt.dn = q.dn AND qt.dt = q.dt
WHERE q.dt = '{{day}}'
