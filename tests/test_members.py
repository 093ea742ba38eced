"""Member profile, daily payments and the type-2 payment history."""

from __future__ import annotations

import itertools
from decimal import Decimal

from studyhall.plans import members as M
from studyhall.plans import pipelines as P
from studyhall.sources import specs

VIP_SCHEMA = "vip_id bigint, vip_level string, start_time string, end_time string, last_modify_time string, max_free string, min_free string, next_level string, operator string, dn string"
PAY_SCHEMA = "uid bigint, paymoney string, siteid bigint, vip_id bigint, dt string, dn string"


def _vips(spark, sites=("webA",)):
    rows = [(v, f"level{v}", "2019-01-01", "2030-12-31", "2023-01-01", "1", "0", str(v + 1), "ops", dn) for dn in sites for v in (1, 2)]
    return spark.createDataFrame(rows, VIP_SCHEMA)


def _payments(spark, rows):
    return spark.createDataFrame(rows, PAY_SCHEMA)


# Member 1 pays 150.5 on the 22nd, 20 on the 23rd and 5 on the 25th; member 2 pays 10 on the 22nd.
PAYMENTS = [
    (1, "150.5", 1, 1, "20190722", "webA"),
    (1, " 20 ", 1, 2, "20190723", "webA"),
    (1, "5.0000", 1, 1, "20190725", "webA"),
    (2, "10", 1, 1, "20190722", "webA"),
]
EXPECTED = [
    (1, Decimal("150.5000"), "2019-07-22", "2019-07-23"),
    (1, Decimal("170.5000"), "2019-07-23", "2019-07-25"),
    (1, Decimal("175.5000"), "2019-07-25", "9999-12-31"),
    (2, Decimal("10.0000"), "2019-07-22", "9999-12-31"),
]


def _rows(df):
    return sorted((r.uid, r.paymoney, r.start_time, r.end_time) for r in df.collect())


def test_history_rebuild(spark):
    h = M.payment_history(_payments(spark, PAYMENTS), _vips(spark), "20190725")
    assert _rows(h) == EXPECTED
    assert M.open_versions(h).count() == 2


def test_replay_in_any_order_equals_rebuild(spark, scratch):
    pay, vips = _payments(spark, PAYMENTS), _vips(spark)
    for order in (["20190722", "20190725", "20190723", "20190723"], ["20190725", "20190722", "20190723"]):
        h = P.payment_history_replay(spark, pay, vips, order, scratch)
        assert _rows(h) == EXPECTED, order


def test_replay_all_permutations_small(spark, scratch):
    pay, vips = _payments(spark, PAYMENTS), _vips(spark)
    days = ["20190722", "20190723", "20190725"]
    for order in itertools.permutations(days):
        h = P.payment_history_replay(spark, pay, vips, list(order) + [order[0]], scratch)
        assert _rows(h) == EXPECTED, order


def test_daily_payments_inner_join_and_sites(spark):
    rows = [
        (1, "10", 1, 1, "20190722", "webA"),
        (1, "20", 1, 9, "20190722", "webA"),
        (1, "n/a", 1, 2, "20190722", "webA"),
        (1, "7", 1, 1, "20190722", "web_A"),
    ]
    daily = M.daily_member_payments(_payments(spark, rows), _vips(spark, ("webA", "web_A")), "20190722")
    got = sorted((r.uid, r.dn, r.paymoney, r.vip_level) for r in daily.collect())
    assert got == [(1, "webA", Decimal("10.0000"), "level2"), (1, "web_A", Decimal("7.0000"), "level1")]


def test_member_profile_rules(spark):
    # Member, registration and payment rows below are made up for the test.
    members = spark.createDataFrame(
        [
            (1, 3, "b", "e", "Axx", "-", "-", "-", "1", "******", "-", "138*****5678", "q", "-", "-", "-", "ip", "z", "20190722", "webA"),
            (2, 3, "b", "e", "Bxx", "-", "-", "-", "1", "******", "-", None, "q", "-", "-", "-", "ip", "z", "20190722", "webA"),
            (1, 3, "b", "e", "Cxx", "-", "-", "-", "1", "******", "-", None, "q", "-", "-", "-", "ip", "z", "20190722", "web_A"),
        ],
        "uid bigint, ad_id bigint, birthday string, email string, fullname string, iconurl string, lastlogin string, mailaddr string, memberlevel string, password string, paymoney string, phone string, qq string, register string, regupdatetime string, unitname string, userip string, zipcode string, dt string, dn string",
    )
    regs = spark.createDataFrame(
        [
            (1, "k", "u", "b", "2019-01-02", "d", "r", "1", "PC", 5, "20190722", "webA"),
            (1, "k", "u", "b", "2019-01-01", "d", "r", "3", "App", 5, "20190722", "webA"),
        ],
        "uid bigint, appkey string, appregurl string, bdp_uuid string, createtime string, domain string, isranreg string, regsource string, regsourcename string, websiteid bigint, dt string, dn string",
    )
    ads = spark.createDataFrame([(3, "ad three", "webA")], "adid bigint, adname string, dn string")
    sites = spark.createDataFrame([(5, "site", "url", 0, "2019", "admin", "webA")], "siteid bigint, sitename string, siteurl string, delete int, createtime string, creator string, dn string")
    pays = _payments(spark, [(1, "10", 5, 1, "20190722", "webA"), (1, "20", 5, 9, "20190723", "webA")])
    prof = {(r.uid, r.dn): r for r in M.member_profile(members, regs, ads, sites, pays, _vips(spark), "20190722").collect()}
    assert set(prof) == {(1, "webA"), (2, "webA"), (1, "web_A")}
    one = prof[(1, "webA")]
    # Two registrations do not double the total; payments of later days count.
    assert one.paymoney == Decimal("30.0000")
    assert one.reg_createtime == "2019-01-01" and one.regsourcename == "App"
    assert one.adname == "ad three" and one.siteid == 5
    # The unknown VIP id 9 counts in the total but brings no level.
    assert one.vip_level == "level1"
    assert prof[(2, "webA")].paymoney is None
    assert prof[(1, "web_A")].paymoney is None and prof[(1, "web_A")].siteid is None
    assert len(M.member_profile(members, regs, ads, sites, pays, _vips(spark), "20190722").columns) == 42


def test_history_checks(spark):
    h = M.payment_history(_payments(spark, PAYMENTS), _vips(spark), "20190725")
    changes = sorted((r.uid, r.start_time, r.old_level, r.new_level) for r in M.vip_level_changes(h).collect())
    assert changes == [(1, "2019-07-23", "level1", "level2"), (1, "2019-07-25", "level2", "level1")]
    as_of = sorted((r.uid, r.paymoney) for r in M.payment_as_of(h, "2019-07-24").collect())
    assert as_of == [(1, Decimal("170.5000")), (2, Decimal("10.0000"))]
    top = sorted((r.uid, r.rk) for r in M.top_spenders(h, 1).collect())
    assert top == [(1, 1)]


def test_merge_equals_rebuild_property(spark, scratch):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    days = ["20190722", "20190723", "20190724"]
    payment = st.tuples(
        st.integers(1, 3),
        st.sampled_from(["1", "2.5", " 3 ", "x", "0.0001"]),
        st.sampled_from([1, 2, 9]),
        st.sampled_from(days),
        st.sampled_from(["webA", "web_A"]),
    )

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(payment, min_size=1, max_size=8), st.permutations(days), st.sampled_from(days))
    def check(rows, order, replay):
        pay = _payments(spark, [(u, m, 1, v, d, dn) for u, m, v, d, dn in rows])
        vips = _vips(spark, ("webA", "web_A"))
        rebuilt = M.payment_history(pay, vips, "20190724")
        merged = P.payment_history_replay(spark, pay, vips, list(order) + [replay], scratch)
        got = sorted((tuple(r) for r in merged.collect()), key=str)
        want = sorted((tuple(r) for r in rebuilt.collect()), key=str)
        assert got == want
        assert all(n == 1 for n in _open_counts(merged).values())

    check()


def _open_counts(history):
    counts = {}
    for r in M.open_versions(history).collect():
        counts[(r.uid, r.dn)] = counts.get((r.uid, r.dn), 0) + 1
    return counts


def test_profile_hot_member_equals_product_minimum(spark):
    """Many rows for one member id: the chosen row equals the least row of the full product."""
    # All rows below are made up for the test.
    member_schema = "uid bigint, ad_id bigint, birthday string, email string, fullname string, iconurl string, lastlogin string, mailaddr string, memberlevel string, password string, paymoney string, phone string, qq string, register string, regupdatetime string, unitname string, userip string, zipcode string, dt string, dn string"
    members = spark.createDataFrame(
        [(0, ad, "b", "e", name, "-", "-", "-", "1", "******", "-", None, "q", "-", "-", "-", "ip", "z", "20190722", "webA") for ad in (2, 1) for name in ("Bxx", "Axx", None)],
        member_schema,
    )
    reg_schema = "uid bigint, appkey string, appregurl string, bdp_uuid string, createtime string, domain string, isranreg string, regsource string, regsourcename string, websiteid bigint, dt string, dn string"
    regs = spark.createDataFrame(
        [(0, key, "u", "b", created, "d", "r", "1", "PC", site, "20190722", "webA") for key in ("k2", "k1") for created in ("2019-02-01", "2019-01-01") for site in (5, 6)],
        reg_schema,
    )
    ads = spark.createDataFrame([(1, "ad one", "webA"), (1, "ad uno", "webA"), (2, "ad two", "webA")], "adid bigint, adname string, dn string")
    sites = spark.createDataFrame([(5, "five", "u5", 0, "2019", "admin", "webA")], "siteid bigint, sitename string, siteurl string, delete int, createtime string, creator string, dn string")
    pays = _payments(spark, [(0, "1", 5, 2, "20190722", "webA"), (0, "2", 5, 1, "20190722", "webA"), (0, "3", 5, 9, "20190722", "webA")])
    vips = _vips(spark)
    got = M.member_profile(members, regs, ads, sites, pays, vips, "20190722").collect()
    assert len(got) == 1
    row = got[0]

    def key(v):
        return (v is not None, v)

    best = None
    for m in members.collect():
        for a in [a for a in ads.collect() if a.adid == m.ad_id] or [None]:
            for r in regs.collect():
                s = next((s for s in sites.collect() if s.siteid == r.websiteid), None)
                for v in [None, *[v for v in vips.collect() if v.vip_id in (1, 2)]]:
                    vip_id = v.vip_id if v else None
                    cand = (r.createtime, vip_id, m.ad_id, m.fullname, r.appkey, a.adname if a else None, s.siteid if s else None)
                    if best is None or [key(x) for x in cand] < [key(x) for x in best]:
                        best = cand
    assert (row.reg_createtime, row.vip_id, row.ad_id, row.fullname, row.appkey, row.adname, row.siteid) == best
    assert row.paymoney == Decimal("6.0000")


def test_latest_profile_merges_day_by_day(spark, odd_dir):
    rows = M.parsed_member_rows(spark, odd_dir).where("dt IS NOT NULL")
    one_pass = sorted(map(tuple, M.latest_profiles(rows).collect()), key=str)
    days = sorted(r.dt for r in rows.select("dt").distinct().collect() if r.dt is not None)
    current = None
    for day in days + [days[0]]:
        batch = rows.where(rows.dt == day)
        current = M.latest_profiles(batch) if current is None else M.merge_latest_profiles(current, batch)
        current = spark.createDataFrame(current.collect(), current.schema)
    merged = sorted(map(tuple, current.collect()), key=str)
    assert merged == one_pass
    assert all(r.password == "******" for r in current.collect())


def test_profile_reads_each_payment_once(spark, capsys):
    def table(columns):
        return spark.createDataFrame([(None,) * len(columns)], ", ".join(f"{c} string" for c in columns))

    logs = [table(s.columns) for s in (specs.MEMBERS, specs.REGISTRATIONS, specs.ADS, specs.MEMBER_SITES)]
    payments = table([*specs.PAYMENTS.columns, "paid_once"]).where("paid_once is null")
    M.member_profile(*logs, payments, table(specs.VIP_LEVELS.columns), "20240313").explain()
    plan = capsys.readouterr().out
    assert len([line for line in plan.splitlines() if "Scan" in line and "paid_once" in line]) == 1
