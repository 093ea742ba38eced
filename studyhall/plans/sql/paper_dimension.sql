-- Paper dimension of {{day}}: view, optional center link and center, required paper.
WITH {{include cte_line_loads}}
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
