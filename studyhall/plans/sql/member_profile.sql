-- One row per member and site of {{member_day}}: member, registration, advert,
-- website, payment total and VIP level.  paymoney sums every payment once;
-- VIP level, end, last-modify and next level are the greatest and the start
-- the least over the member's paid VIP levels; every other column comes from
-- the first joined row by reg_createtime, vip_id and the rest (NULLs first).
WITH {{include cte_line_loads}},
pay AS (
  SELECT *, TRY_CAST(regexp_replace(paymoney, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(10,4)) AS amount
  FROM payments
),
totals AS (SELECT uid, dn, CAST(sum(amount) AS DECIMAL(20,4)) AS paymoney FROM pay GROUP BY uid, dn),
paid_vip AS (
  SELECT DISTINCT p.uid, p.dn, v.vip_id, v.vip_level, v.start_time AS vip_start_time, v.end_time AS vip_end_time,
         v.last_modify_time AS vip_last_modify_time, v.max_free AS vip_max_free, v.min_free AS vip_min_free,
         v.next_level AS vip_next_level, v.operator AS vip_operator
  FROM pay p LEFT JOIN vip_levels v ON v.vip_id = p.vip_id AND v.dn = p.dn
),
vip_agg AS (
  SELECT uid, dn, max(vip_level) AS vip_level, min(vip_start_time) AS vip_start_time, max(vip_end_time) AS vip_end_time,
         max(vip_last_modify_time) AS vip_last_modify_time, max(vip_next_level) AS vip_next_level
  FROM paid_vip GROUP BY uid, dn
),
joined AS (
  SELECT m.uid, m.dn, r.createtime AS reg_createtime, pv.vip_id,
         m.ad_id, m.fullname, m.iconurl, m.lastlogin, m.mailaddr, m.memberlevel, m.password, m.phone, m.qq, m.register,
         m.regupdatetime, m.unitname, m.userip, m.zipcode, r.appkey, r.appregurl, r.bdp_uuid, r.domain, r.isranreg,
         r.regsource, r.regsourcename, a.adname, s.siteid, s.sitename, s.siteurl, s.delete AS site_delete,
         s.createtime AS site_createtime, s.creator AS site_creator, pv.vip_level, pv.vip_start_time, pv.vip_end_time,
         pv.vip_last_modify_time, pv.vip_max_free, pv.vip_min_free, pv.vip_next_level, pv.vip_operator
  FROM members m
  LEFT JOIN registrations r ON r.uid = m.uid AND r.dn = m.dn
  LEFT JOIN ads a ON a.adid = m.ad_id AND a.dn = m.dn
  LEFT JOIN member_sites s ON s.siteid = r.websiteid AND s.dn = m.dn
  LEFT JOIN paid_vip pv ON pv.uid = m.uid AND pv.dn = m.dn
  WHERE m.dt = '{{member_day}}'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY
    reg_createtime ASC NULLS FIRST, vip_id ASC NULLS FIRST, ad_id ASC NULLS FIRST, fullname ASC NULLS FIRST,
    iconurl ASC NULLS FIRST, lastlogin ASC NULLS FIRST, mailaddr ASC NULLS FIRST, memberlevel ASC NULLS FIRST,
    password ASC NULLS FIRST, phone ASC NULLS FIRST, qq ASC NULLS FIRST, register ASC NULLS FIRST,
    regupdatetime ASC NULLS FIRST, unitname ASC NULLS FIRST, userip ASC NULLS FIRST, zipcode ASC NULLS FIRST,
    appkey ASC NULLS FIRST, appregurl ASC NULLS FIRST, bdp_uuid ASC NULLS FIRST, domain ASC NULLS FIRST,
    isranreg ASC NULLS FIRST, regsource ASC NULLS FIRST, regsourcename ASC NULLS FIRST, adname ASC NULLS FIRST,
    siteid ASC NULLS FIRST, sitename ASC NULLS FIRST, siteurl ASC NULLS FIRST, site_delete ASC NULLS FIRST,
    site_createtime ASC NULLS FIRST, site_creator ASC NULLS FIRST, vip_level ASC NULLS FIRST,
    vip_start_time ASC NULLS FIRST, vip_end_time ASC NULLS FIRST, vip_last_modify_time ASC NULLS FIRST,
    vip_max_free ASC NULLS FIRST, vip_min_free ASC NULLS FIRST, vip_next_level ASC NULLS FIRST,
    vip_operator ASC NULLS FIRST) AS rn
  FROM joined
)
SELECT r.uid, r.ad_id, r.fullname, r.iconurl, r.lastlogin, r.mailaddr, r.memberlevel, r.password, t.paymoney,
       r.phone, r.qq, r.register, r.regupdatetime, r.unitname, r.userip, r.zipcode, r.appkey, r.appregurl,
       r.bdp_uuid, r.reg_createtime, r.domain, r.isranreg, r.regsource, r.regsourcename, r.adname, r.siteid,
       r.sitename, r.siteurl, r.site_delete, r.site_createtime, r.site_creator, r.vip_id, g.vip_level,
       g.vip_start_time, g.vip_end_time, g.vip_last_modify_time, r.vip_max_free, r.vip_min_free,
       g.vip_next_level, r.vip_operator, '{{member_day}}' AS dt, r.dn
FROM ranked r
LEFT JOIN totals t ON t.uid = r.uid AND t.dn = r.dn
LEFT JOIN vip_agg g ON g.uid = r.uid AND g.dn = r.dn
WHERE r.rn = 1
