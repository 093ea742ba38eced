-- Typed rows of every raw log under the load rules, one CTE per log, plus the
-- parsed lines with a reject reason (parsed_<log>).  A line is accepted when,
-- trimmed of U+0000..U+0020, it is one JSON object and every int field it reads
-- is missing or numeric; ints truncate toward zero and default to 0.
parsed_registrations AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.uid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.uid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.websiteid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.websiteid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM reg_lines) s0) s1) s2) s3
),
registrations_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.uid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.uid') AS DECIMAL(38,6))) AS BIGINT) END AS uid,
    regexp_replace(json_extract_string(_o, '$.appkey'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appkey,
    regexp_replace(json_extract_string(_o, '$.appregurl'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS appregurl,
    regexp_replace(json_extract_string(_o, '$.bdp_uuid'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bdp_uuid,
    regexp_replace(json_extract_string(_o, '$.createtime'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS createtime,
    regexp_replace(json_extract_string(_o, '$.domain'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS domain,
    regexp_replace(json_extract_string(_o, '$.isranreg'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS isranreg,
    regexp_replace(json_extract_string(_o, '$.regsource'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS regsource,
    CASE regexp_replace(json_extract_string(_o, '$.regsource'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat' ELSE 'other' END AS regsourcename,
    CASE WHEN json_extract_string(_o, '$.websiteid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.websiteid') AS DECIMAL(38,6))) AS BIGINT) END AS websiteid,
    regexp_replace(json_extract_string(_o, '$.dt'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dt,
    regexp_replace(json_extract_string(_o, '$.dn'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dn
  FROM (SELECT * FROM parsed_registrations WHERE _reason IS NULL) s4
),
registrations AS (SELECT uid, appkey, appregurl, bdp_uuid, createtime, domain, isranreg, regsource, regsourcename, websiteid, dt, dn FROM registrations_lines),
parsed_ads AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.adid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.adid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'ad') s0) s1) s2) s3
),
ads_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.adid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.adid') AS DECIMAL(38,6))) AS BIGINT) END AS adid,
    regexp_replace(json_extract_string(_o, '$.adname'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS adname,
    regexp_replace(json_extract_string(_o, '$.dn'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS dn
  FROM (SELECT * FROM parsed_ads WHERE _reason IS NULL) s4
),
ads AS (SELECT adid, adname, dn FROM ads_lines),
parsed_members AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.uid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.uid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.ad_id') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.ad_id') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM member_lines) s0) s1) s2) s3
),
members_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.uid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.uid') AS DECIMAL(38,6))) AS BIGINT) END AS uid,
    CASE WHEN json_extract_string(_o, '$.ad_id') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.ad_id') AS DECIMAL(38,6))) AS BIGINT) END AS ad_id,
    json_extract_string(_o, '$.birthday') AS birthday,
    json_extract_string(_o, '$.email') AS email,
    CASE WHEN json_extract_string(_o, '$.fullname') IS NULL OR length(json_extract_string(_o, '$.fullname')) = 0 THEN NULL ELSE substring(json_extract_string(_o, '$.fullname'), 1, 1) || 'xx' END AS fullname,
    json_extract_string(_o, '$.iconurl') AS iconurl,
    json_extract_string(_o, '$.lastlogin') AS lastlogin,
    json_extract_string(_o, '$.mailaddr') AS mailaddr,
    json_extract_string(_o, '$.memberlevel') AS memberlevel,
    '******' AS password,
    json_extract_string(_o, '$.paymoney') AS paymoney,
    CASE WHEN length(json_extract_string(_o, '$.phone')) >= 11 THEN substring(json_extract_string(_o, '$.phone'), 1, 3) || '*****' || substring(json_extract_string(_o, '$.phone'), 8, 4) ELSE NULL END AS phone,
    json_extract_string(_o, '$.qq') AS qq,
    json_extract_string(_o, '$.register') AS register,
    json_extract_string(_o, '$.regupdatetime') AS regupdatetime,
    json_extract_string(_o, '$.unitname') AS unitname,
    json_extract_string(_o, '$.userip') AS userip,
    json_extract_string(_o, '$.zipcode') AS zipcode,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_members WHERE _reason IS NULL) s4
),
members AS (SELECT uid, ad_id, birthday, email, fullname, iconurl, lastlogin, mailaddr, memberlevel, password, paymoney, phone, qq, register, regupdatetime, unitname, userip, zipcode, dt, dn FROM members_lines),
parsed_member_sites AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.siteid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.delete') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.delete') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'website') s0) s1) s2) s3
),
member_sites_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.siteid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6))) AS BIGINT) END AS siteid,
    json_extract_string(_o, '$.sitename') AS sitename,
    json_extract_string(_o, '$.siteurl') AS siteurl,
    CASE WHEN json_extract_string(_o, '$.delete') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.delete') AS DECIMAL(38,6))) AS INTEGER) END AS delete,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_member_sites WHERE _reason IS NULL) s4
),
member_sites AS (SELECT siteid, sitename, siteurl, delete, createtime, creator, dn FROM member_sites_lines),
parsed_payments AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.uid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.uid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.siteid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.vip_id') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.vip_id') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM payment_lines) s0) s1) s2) s3
),
payments_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.uid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.uid') AS DECIMAL(38,6))) AS BIGINT) END AS uid,
    json_extract_string(_o, '$.paymoney') AS paymoney,
    CASE WHEN json_extract_string(_o, '$.siteid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6))) AS BIGINT) END AS siteid,
    CASE WHEN json_extract_string(_o, '$.vip_id') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.vip_id') AS DECIMAL(38,6))) AS BIGINT) END AS vip_id,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_payments WHERE _reason IS NULL) s4
),
payments AS (SELECT uid, paymoney, siteid, vip_id, dt, dn FROM payments_lines),
parsed_vip_levels AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.vip_id') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.vip_id') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'vip_level') s0) s1) s2) s3
),
vip_levels_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.vip_id') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.vip_id') AS DECIMAL(38,6))) AS BIGINT) END AS vip_id,
    json_extract_string(_o, '$.vip_level') AS vip_level,
    json_extract_string(_o, '$.start_time') AS start_time,
    json_extract_string(_o, '$.end_time') AS end_time,
    json_extract_string(_o, '$.last_modify_time') AS last_modify_time,
    json_extract_string(_o, '$.max_free') AS max_free,
    json_extract_string(_o, '$.min_free') AS min_free,
    json_extract_string(_o, '$.next_level') AS next_level,
    json_extract_string(_o, '$.operator') AS operator,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_vip_levels WHERE _reason IS NULL) s4
),
vip_levels AS (SELECT vip_id, vip_level, start_time, end_time, last_modify_time, max_free, min_free, next_level, operator, dn FROM vip_levels_lines),
parsed_chapters AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.chapterid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.chapterid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.chapterlistid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.chapterlistid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.courseid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.chapternum') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.chapternum') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.outchapterid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.outchapterid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'chapter') s0) s1) s2) s3
),
chapters_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.chapterid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.chapterid') AS DECIMAL(38,6))) AS BIGINT) END AS chapterid,
    CASE WHEN json_extract_string(_o, '$.chapterlistid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.chapterlistid') AS DECIMAL(38,6))) AS BIGINT) END AS chapterlistid,
    json_extract_string(_o, '$.chaptername') AS chaptername,
    json_extract_string(_o, '$.sequence') AS sequence,
    json_extract_string(_o, '$.showstatus') AS showstatus,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    CASE WHEN json_extract_string(_o, '$.courseid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6))) AS BIGINT) END AS courseid,
    CASE WHEN json_extract_string(_o, '$.chapternum') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.chapternum') AS DECIMAL(38,6))) AS BIGINT) END AS chapternum,
    CASE WHEN json_extract_string(_o, '$.outchapterid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.outchapterid') AS DECIMAL(38,6))) AS BIGINT) END AS outchapterid,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_chapters WHERE _reason IS NULL) s4
),
chapters AS (SELECT chapterid, chapterlistid, chaptername, sequence, showstatus, creator, createtime, courseid, chapternum, outchapterid, dt, dn FROM chapters_lines),
parsed_chapter_lists AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.chapterlistid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.chapterlistid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.courseid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.chapterallnum') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.chapterallnum') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'chapter_list') s0) s1) s2) s3
),
chapter_lists_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.chapterlistid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.chapterlistid') AS DECIMAL(38,6))) AS BIGINT) END AS chapterlistid,
    json_extract_string(_o, '$.chapterlistname') AS chapterlistname,
    CASE WHEN json_extract_string(_o, '$.courseid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6))) AS BIGINT) END AS courseid,
    CASE WHEN json_extract_string(_o, '$.chapterallnum') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.chapterallnum') AS DECIMAL(38,6))) AS BIGINT) END AS chapterallnum,
    json_extract_string(_o, '$.sequence') AS sequence,
    json_extract_string(_o, '$.status') AS status,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_chapter_lists WHERE _reason IS NULL) s4
),
chapter_lists AS (SELECT chapterlistid, chapterlistname, courseid, chapterallnum, sequence, status, creator, createtime, dt, dn FROM chapter_lists_lines),
parsed_points AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.pointid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.pointid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.courseid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.excisenum') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.excisenum') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.pointlistid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.pointlistid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.chapterid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.chapterid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'point') s0) s1) s2) s3
),
points_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.pointid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.pointid') AS DECIMAL(38,6))) AS BIGINT) END AS pointid,
    CASE WHEN json_extract_string(_o, '$.courseid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6))) AS BIGINT) END AS courseid,
    json_extract_string(_o, '$.pointname') AS pointname,
    json_extract_string(_o, '$.pointyear') AS pointyear,
    json_extract_string(_o, '$.chapter') AS chapter,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.status') AS status,
    json_extract_string(_o, '$.modifystatus') AS modifystatus,
    CASE WHEN json_extract_string(_o, '$.excisenum') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.excisenum') AS DECIMAL(38,6))) AS BIGINT) END AS excisenum,
    CASE WHEN json_extract_string(_o, '$.pointlistid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.pointlistid') AS DECIMAL(38,6))) AS BIGINT) END AS pointlistid,
    CASE WHEN json_extract_string(_o, '$.chapterid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.chapterid') AS DECIMAL(38,6))) AS BIGINT) END AS chapterid,
    json_extract_string(_o, '$.sequence') AS sequence,
    json_extract_string(_o, '$.pointdescribe') AS pointdescribe,
    json_extract_string(_o, '$.pointlevel') AS pointlevel,
    json_extract_string(_o, '$.typelist') AS typelist,
    TRY_CAST(regexp_replace(json_extract_string(_o, '$.score'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(10,1)) AS score,
    json_extract_string(_o, '$.thought') AS thought,
    json_extract_string(_o, '$.remid') AS remid,
    json_extract_string(_o, '$.pointnamelist') AS pointnamelist,
    json_extract_string(_o, '$.typelistids') AS typelistids,
    json_extract_string(_o, '$.pointlist') AS pointlist,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_points WHERE _reason IS NULL) s4
),
points AS (SELECT pointid, courseid, pointname, pointyear, chapter, creator, createtime, status, modifystatus, excisenum, pointlistid, chapterid, sequence, pointdescribe, pointlevel, typelist, score, thought, remid, pointnamelist, typelistids, pointlist, dt, dn FROM points_lines),
parsed_point_questions AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.pointid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.pointid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.questionid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.questionid') AS DECIMAL(38,6)) IS NULL) OR (coalesce(json_extract_string(_o, '$.questtype'), json_extract_string(_o, '$.questype')) IS NOT NULL AND TRY_CAST(coalesce(json_extract_string(_o, '$.questtype'), json_extract_string(_o, '$.questype')) AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'point_question') s0) s1) s2) s3
),
point_questions_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.pointid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.pointid') AS DECIMAL(38,6))) AS BIGINT) END AS pointid,
    CASE WHEN json_extract_string(_o, '$.questionid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.questionid') AS DECIMAL(38,6))) AS BIGINT) END AS questionid,
    CASE WHEN coalesce(json_extract_string(_o, '$.questtype'), json_extract_string(_o, '$.questype')) IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(coalesce(json_extract_string(_o, '$.questtype'), json_extract_string(_o, '$.questype')) AS DECIMAL(38,6))) AS BIGINT) END AS questype,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_point_questions WHERE _reason IS NULL) s4
),
point_questions AS (SELECT pointid, questionid, questype, creator, createtime, dt, dn FROM point_questions_lines),
parsed_site_courses AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.sitecourseid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.sitecourseid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.siteid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.courseid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.boardid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.boardid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'site_course') s0) s1) s2) s3
),
site_courses_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.sitecourseid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.sitecourseid') AS DECIMAL(38,6))) AS BIGINT) END AS sitecourseid,
    CASE WHEN json_extract_string(_o, '$.siteid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6))) AS BIGINT) END AS siteid,
    CASE WHEN json_extract_string(_o, '$.courseid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6))) AS BIGINT) END AS courseid,
    json_extract_string(_o, '$.sitecoursename') AS sitecoursename,
    json_extract_string(_o, '$.coursechapter') AS coursechapter,
    json_extract_string(_o, '$.sequence') AS sequence,
    json_extract_string(_o, '$.status') AS status,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.helppaperstatus') AS helppaperstatus,
    json_extract_string(_o, '$.servertype') AS servertype,
    CASE WHEN json_extract_string(_o, '$.boardid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.boardid') AS DECIMAL(38,6))) AS BIGINT) END AS boardid,
    json_extract_string(_o, '$.showstatus') AS showstatus,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_site_courses WHERE _reason IS NULL) s4
),
site_courses AS (SELECT sitecourseid, siteid, courseid, sitecoursename, coursechapter, sequence, status, creator, createtime, helppaperstatus, servertype, boardid, showstatus, dt, dn FROM site_courses_lines),
parsed_courses AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.courseid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.majorid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.majorid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.chapterlistid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.chapterlistid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.pointlistid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.pointlistid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'course') s0) s1) s2) s3
),
courses_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.courseid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6))) AS BIGINT) END AS courseid,
    CASE WHEN json_extract_string(_o, '$.majorid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.majorid') AS DECIMAL(38,6))) AS BIGINT) END AS majorid,
    json_extract_string(_o, '$.coursename') AS coursename,
    json_extract_string(_o, '$.coursechapter') AS coursechapter,
    coalesce(json_extract_string(_o, '$.sequnece'), json_extract_string(_o, '$.sequence')) AS sequence,
    json_extract_string(_o, '$.isadvc') AS isadvc,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.status') AS status,
    CASE WHEN json_extract_string(_o, '$.chapterlistid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.chapterlistid') AS DECIMAL(38,6))) AS BIGINT) END AS chapterlistid,
    CASE WHEN json_extract_string(_o, '$.pointlistid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.pointlistid') AS DECIMAL(38,6))) AS BIGINT) END AS pointlistid,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_courses WHERE _reason IS NULL) s4
),
courses AS (SELECT courseid, majorid, coursename, coursechapter, sequence, isadvc, creator, createtime, status, chapterlistid, pointlistid, dt, dn FROM courses_lines),
parsed_course_subjects AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.courseeduid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.courseeduid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.edusubjectid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.edusubjectid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.courseid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.majorid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.majorid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'course_edusubject') s0) s1) s2) s3
),
course_subjects_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.courseeduid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.courseeduid') AS DECIMAL(38,6))) AS BIGINT) END AS courseeduid,
    CASE WHEN json_extract_string(_o, '$.edusubjectid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.edusubjectid') AS DECIMAL(38,6))) AS BIGINT) END AS edusubjectid,
    CASE WHEN json_extract_string(_o, '$.courseid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6))) AS BIGINT) END AS courseid,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    CASE WHEN json_extract_string(_o, '$.majorid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.majorid') AS DECIMAL(38,6))) AS BIGINT) END AS majorid,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_course_subjects WHERE _reason IS NULL) s4
),
course_subjects AS (SELECT courseeduid, edusubjectid, courseid, creator, createtime, majorid, dt, dn FROM course_subjects_lines),
parsed_quiz_websites AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.siteid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'qz_website') s0) s1) s2) s3
),
quiz_websites_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.siteid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6))) AS BIGINT) END AS siteid,
    json_extract_string(_o, '$.sitename') AS sitename,
    json_extract_string(_o, '$.domain') AS domain,
    json_extract_string(_o, '$.sequence') AS sequence,
    json_extract_string(_o, '$.multicastserver') AS multicastserver,
    json_extract_string(_o, '$.templateserver') AS templateserver,
    json_extract_string(_o, '$.status') AS status,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.multicastgateway') AS multicastgateway,
    json_extract_string(_o, '$.multicastport') AS multicastport,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_quiz_websites WHERE _reason IS NULL) s4
),
quiz_websites AS (SELECT siteid, sitename, domain, sequence, multicastserver, templateserver, status, creator, createtime, multicastgateway, multicastport, dt, dn FROM quiz_websites_lines),
parsed_majors AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.majorid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.majorid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.businessid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.businessid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.siteid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'major') s0) s1) s2) s3
),
majors_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.majorid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.majorid') AS DECIMAL(38,6))) AS BIGINT) END AS majorid,
    CASE WHEN json_extract_string(_o, '$.businessid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.businessid') AS DECIMAL(38,6))) AS BIGINT) END AS businessid,
    CASE WHEN json_extract_string(_o, '$.siteid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6))) AS BIGINT) END AS siteid,
    json_extract_string(_o, '$.majorname') AS majorname,
    json_extract_string(_o, '$.shortname') AS shortname,
    json_extract_string(_o, '$.status') AS status,
    json_extract_string(_o, '$.sequence') AS sequence,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.columm_sitetype') AS columm_sitetype,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_majors WHERE _reason IS NULL) s4
),
majors AS (SELECT majorid, businessid, siteid, majorname, shortname, status, sequence, creator, createtime, columm_sitetype, dt, dn FROM majors_lines),
parsed_businesses AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.businessid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.businessid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.siteid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'business') s0) s1) s2) s3
),
businesses_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.businessid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.businessid') AS DECIMAL(38,6))) AS BIGINT) END AS businessid,
    json_extract_string(_o, '$.businessname') AS businessname,
    json_extract_string(_o, '$.sequence') AS sequence,
    json_extract_string(_o, '$.status') AS status,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    CASE WHEN json_extract_string(_o, '$.siteid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.siteid') AS DECIMAL(38,6))) AS BIGINT) END AS siteid,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_businesses WHERE _reason IS NULL) s4
),
businesses AS (SELECT businessid, businessname, sequence, status, creator, createtime, siteid, dt, dn FROM businesses_lines),
parsed_paper_views AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.paperviewid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.paperviewid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.paperid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.paperid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.dayiid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.dayiid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.paperviewcatid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.paperviewcatid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'paper_view') s0) s1) s2) s3
),
paper_views_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.paperviewid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.paperviewid') AS DECIMAL(38,6))) AS BIGINT) END AS paperviewid,
    CASE WHEN json_extract_string(_o, '$.paperid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.paperid') AS DECIMAL(38,6))) AS BIGINT) END AS paperid,
    json_extract_string(_o, '$.paperviewname') AS paperviewname,
    json_extract_string(_o, '$.paperparam') AS paperparam,
    json_extract_string(_o, '$.openstatus') AS openstatus,
    json_extract_string(_o, '$.explainurl') AS explainurl,
    json_extract_string(_o, '$.iscontest') AS iscontest,
    json_extract_string(_o, '$.contesttime') AS contesttime,
    json_extract_string(_o, '$.conteststarttime') AS conteststarttime,
    json_extract_string(_o, '$.contestendtime') AS contestendtime,
    json_extract_string(_o, '$.contesttimelimit') AS contesttimelimit,
    CASE WHEN json_extract_string(_o, '$.dayiid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.dayiid') AS DECIMAL(38,6))) AS BIGINT) END AS dayiid,
    json_extract_string(_o, '$.status') AS status,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    CASE WHEN json_extract_string(_o, '$.paperviewcatid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.paperviewcatid') AS DECIMAL(38,6))) AS BIGINT) END AS paperviewcatid,
    json_extract_string(_o, '$.modifystatus') AS modifystatus,
    json_extract_string(_o, '$.description') AS description,
    json_extract_string(_o, '$.papertype') AS papertype,
    json_extract_string(_o, '$.downurl') AS downurl,
    json_extract_string(_o, '$.paperuse') AS paperuse,
    json_extract_string(_o, '$.paperdifficult') AS paperdifficult,
    json_extract_string(_o, '$.testreport') AS testreport,
    json_extract_string(_o, '$.paperuseshow') AS paperuseshow,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_paper_views WHERE _reason IS NULL) s4
),
paper_views AS (SELECT paperviewid, paperid, paperviewname, paperparam, openstatus, explainurl, iscontest, contesttime, conteststarttime, contestendtime, contesttimelimit, dayiid, status, creator, createtime, paperviewcatid, modifystatus, description, papertype, downurl, paperuse, paperdifficult, testreport, paperuseshow, dt, dn FROM paper_views_lines),
parsed_center_papers AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.paperviewid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.paperviewid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.centerid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.centerid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'center_paper') s0) s1) s2) s3
),
center_papers_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.paperviewid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.paperviewid') AS DECIMAL(38,6))) AS BIGINT) END AS paperviewid,
    CASE WHEN json_extract_string(_o, '$.centerid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.centerid') AS DECIMAL(38,6))) AS BIGINT) END AS centerid,
    json_extract_string(_o, '$.openstatus') AS openstatus,
    json_extract_string(_o, '$.sequence') AS sequence,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_center_papers WHERE _reason IS NULL) s4
),
center_papers AS (SELECT paperviewid, centerid, openstatus, sequence, creator, createtime, dt, dn FROM center_papers_lines),
parsed_papers AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.paperid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.paperid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.papercatid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.papercatid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.courseid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.chapterid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.chapterid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.chapterlistid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.chapterlistid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'paper') s0) s1) s2) s3
),
papers_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.paperid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.paperid') AS DECIMAL(38,6))) AS BIGINT) END AS paperid,
    CASE WHEN json_extract_string(_o, '$.papercatid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.papercatid') AS DECIMAL(38,6))) AS BIGINT) END AS papercatid,
    CASE WHEN json_extract_string(_o, '$.courseid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.courseid') AS DECIMAL(38,6))) AS BIGINT) END AS courseid,
    json_extract_string(_o, '$.paperyear') AS paperyear,
    json_extract_string(_o, '$.chapter') AS chapter,
    json_extract_string(_o, '$.suitnum') AS suitnum,
    json_extract_string(_o, '$.papername') AS papername,
    json_extract_string(_o, '$.status') AS status,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    TRY_CAST(regexp_replace(json_extract_string(_o, '$.totalscore'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(10,1)) AS totalscore,
    CASE WHEN json_extract_string(_o, '$.chapterid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.chapterid') AS DECIMAL(38,6))) AS BIGINT) END AS chapterid,
    CASE WHEN json_extract_string(_o, '$.chapterlistid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.chapterlistid') AS DECIMAL(38,6))) AS BIGINT) END AS chapterlistid,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_papers WHERE _reason IS NULL) s4
),
papers AS (SELECT paperid, papercatid, courseid, paperyear, chapter, suitnum, papername, status, creator, createtime, totalscore, chapterid, chapterlistid, dt, dn FROM papers_lines),
parsed_centers AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.centerid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.centerid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'center') s0) s1) s2) s3
),
centers_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.centerid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.centerid') AS DECIMAL(38,6))) AS BIGINT) END AS centerid,
    json_extract_string(_o, '$.centername') AS centername,
    json_extract_string(_o, '$.centeryear') AS centeryear,
    json_extract_string(_o, '$.centertype') AS centertype,
    json_extract_string(_o, '$.openstatus') AS openstatus,
    json_extract_string(_o, '$.centerparam') AS centerparam,
    json_extract_string(_o, '$.description') AS description,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.sequence') AS sequence,
    json_extract_string(_o, '$.provideuser') AS provideuser,
    json_extract_string(_o, '$.centerviewtype') AS centerviewtype,
    json_extract_string(_o, '$.stage') AS stage,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_centers WHERE _reason IS NULL) s4
),
centers AS (SELECT centerid, centername, centeryear, centertype, openstatus, centerparam, description, creator, createtime, sequence, provideuser, centerviewtype, stage, dt, dn FROM centers_lines),
parsed_questions AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.questionid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.questionid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.parentid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.parentid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.questypeid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.questypeid') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.quesviewtype') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.quesviewtype') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.optnum') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.optnum') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'question') s0) s1) s2) s3
),
questions_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.questionid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.questionid') AS DECIMAL(38,6))) AS BIGINT) END AS questionid,
    CASE WHEN json_extract_string(_o, '$.parentid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.parentid') AS DECIMAL(38,6))) AS BIGINT) END AS parentid,
    CASE WHEN json_extract_string(_o, '$.questypeid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.questypeid') AS DECIMAL(38,6))) AS BIGINT) END AS questypeid,
    CASE WHEN json_extract_string(_o, '$.quesviewtype') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.quesviewtype') AS DECIMAL(38,6))) AS BIGINT) END AS quesviewtype,
    json_extract_string(_o, '$.content') AS content,
    json_extract_string(_o, '$.answer') AS answer,
    json_extract_string(_o, '$.analysis') AS analysis,
    json_extract_string(_o, '$.limitminute') AS limitminute,
    CASE WHEN json_extract_string(_o, '$.score') IS NULL THEN CAST(0 AS DECIMAL(10,1)) ELSE TRY_CAST(regexp_replace(json_extract_string(_o, '$.score'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(10,1)) END AS score,
    CASE WHEN json_extract_string(_o, '$.splitscore') IS NULL THEN CAST(0 AS DECIMAL(10,1)) ELSE TRY_CAST(regexp_replace(json_extract_string(_o, '$.splitscore'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(10,1)) END AS splitscore,
    json_extract_string(_o, '$.status') AS status,
    CASE WHEN json_extract_string(_o, '$.optnum') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.optnum') AS DECIMAL(38,6))) AS BIGINT) END AS optnum,
    json_extract_string(_o, '$.lecture') AS lecture,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.modifystatus') AS modifystatus,
    json_extract_string(_o, '$.attanswer') AS attanswer,
    json_extract_string(_o, '$.questag') AS questag,
    json_extract_string(_o, '$.vanalysisaddr') AS vanalysisaddr,
    json_extract_string(_o, '$.difficulty') AS difficulty,
    json_extract_string(_o, '$.quesskill') AS quesskill,
    json_extract_string(_o, '$.vdeoaddr') AS vdeoaddr,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_questions WHERE _reason IS NULL) s4
),
questions AS (SELECT questionid, parentid, questypeid, quesviewtype, content, answer, analysis, limitminute, score, splitscore, status, optnum, lecture, creator, createtime, modifystatus, attanswer, questag, vanalysisaddr, difficulty, quesskill, vdeoaddr, dt, dn FROM questions_lines),
parsed_question_types AS (
  SELECT line, _o, CASE WHEN _o IS NULL THEN 'not_object'
                        WHEN (json_extract_string(_o, '$.quesviewtype') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.quesviewtype') AS DECIMAL(38,6)) IS NULL) OR (json_extract_string(_o, '$.questypeid') IS NOT NULL AND TRY_CAST(json_extract_string(_o, '$.questypeid') AS DECIMAL(38,6)) IS NULL) THEN 'bad_number' END AS _reason
  FROM (SELECT line, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _o
        FROM (SELECT line, CASE WHEN json_valid(_t) THEN _t END AS _v
              FROM (SELECT line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS _t FROM (SELECT line FROM dim_lines WHERE log = 'question_type') s0) s1) s2) s3
),
question_types_lines AS (
  SELECT line AS _line,
    CASE WHEN json_extract_string(_o, '$.quesviewtype') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.quesviewtype') AS DECIMAL(38,6))) AS BIGINT) END AS quesviewtype,
    json_extract_string(_o, '$.viewtypename') AS viewtypename,
    CASE WHEN json_extract_string(_o, '$.questypeid') IS NULL THEN 0 ELSE CAST(trunc(TRY_CAST(json_extract_string(_o, '$.questypeid') AS DECIMAL(38,6))) AS BIGINT) END AS questypeid,
    json_extract_string(_o, '$.description') AS description,
    json_extract_string(_o, '$.status') AS status,
    json_extract_string(_o, '$.creator') AS creator,
    json_extract_string(_o, '$.createtime') AS createtime,
    json_extract_string(_o, '$.papertypename') AS papertypename,
    json_extract_string(_o, '$.sequence') AS sequence,
    json_extract_string(_o, '$.remark') AS remark,
    json_extract_string(_o, '$.splitscoretype') AS splitscoretype,
    json_extract_string(_o, '$.dt') AS dt,
    json_extract_string(_o, '$.dn') AS dn
  FROM (SELECT * FROM parsed_question_types WHERE _reason IS NULL) s4
),
question_types AS (SELECT quesviewtype, viewtypename, questypeid, description, status, creator, createtime, papertypename, sequence, remark, splitscoretype, dt, dn FROM question_types_lines)
