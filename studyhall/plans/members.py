"""Member warehouse: profile of the day, daily payments and payment history.

All member keys are ``(uid, dn)``: the same uid on two sites is two members.
Payments are reduced per member before they meet registrations or member
rows, so repeated registrations never multiply a payment total and the joins
stay one row per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyhall.functions.scalars import decimal_or_null, yyyymmdd_to_iso
from studyhall.operators.aggregates import first_by
from studyhall.operators.history import OPEN_END, close_versions, merge_day
from studyhall.operators.ranking import dense_rank_within
from studyhall.sources import specs
from studyhall.sources.loads import accepted, load_log, parse_lines, raw_lines, select_rows

MEMBER = ["uid", "dn"]
HISTORY_COLUMNS = ["uid", "paymoney", "vip_level", "start_time", "end_time", "dn"]
MONEY = "decimal(10,4)"
MONEY_TOTAL = "decimal(20,4)"

PROFILE_COLUMNS = (
    "uid ad_id fullname iconurl lastlogin mailaddr memberlevel password paymoney phone qq register "
    "regupdatetime unitname userip zipcode appkey appregurl bdp_uuid reg_createtime domain isranreg "
    "regsource regsourcename adname siteid sitename siteurl site_delete site_createtime site_creator "
    "vip_id vip_level vip_start_time vip_end_time vip_last_modify_time vip_max_free vip_min_free "
    "vip_next_level vip_operator dt dn"
).split()

# Member columns of the profile, in output order (they break ties in that order).
MEMBER_COLUMNS_IN_ORDER = [
    "ad_id",
    "fullname",
    "iconurl",
    "lastlogin",
    "mailaddr",
    "memberlevel",
    "password",
    "phone",
    "qq",
    "register",
    "regupdatetime",
    "unitname",
    "userip",
    "zipcode",
]

VIP_PREFIXED = ["start_time", "end_time", "last_modify_time", "max_free", "min_free", "next_level", "operator"]


def validate_day(day: str) -> str:
    """A run day is eight digits (``yyyyMMdd``) and is compared as text."""
    if not (isinstance(day, str) and len(day) == 8 and day.isdigit()):
        raise ValueError(f"day must be yyyyMMdd, got {day!r}")
    return day


def iso_day(day: str) -> str:
    """``yyyyMMdd`` to ``yyyy-MM-dd``."""
    return f"{day[:4]}-{day[4:6]}-{day[6:]}"


def payment_amounts(payments: DataFrame) -> DataFrame:
    """Payments with ``amount``: trimmed text as ``decimal(10,4)``, NULL if not a number."""
    return payments.withColumn("amount", decimal_or_null("paymoney", MONEY))


# ------------------------------------------------------------------ profile


def member_profile(
    members: DataFrame,
    registrations: DataFrame,
    ads: DataFrame,
    sites: DataFrame,
    payments: DataFrame,
    vip_levels: DataFrame,
    day: str,
    variant: str = "sql",
) -> DataFrame:
    """One 42-column row per member and site for ``day``.

    Members of the day are left-joined to registrations, adverts, the
    registration's website, payments and VIP levels (all within the site).
    ``paymoney`` is the exact total of all the member's payments; the VIP level,
    end, last-modify and next-level values are the greatest and the start the
    least over the member's paid VIP levels.  Every other column comes from one
    joined row: earliest ``reg_createtime`` (NULL first), then lowest
    ``vip_id``, then the remaining columns ascending.

    ``variant="typed"`` applies the rules of a typed per-member reducer
    instead: a member without payments gets 0, ``vip_next_level`` comes from
    the chosen row rather than being the greatest, and ``siteid`` / ``vip_id``
    keep the registration's website id and the payment's VIP id even when no
    website or VIP level matches.
    """
    if variant not in ("sql", "typed"):
        raise ValueError(f"unknown variant {variant!r}")
    typed = variant == "typed"
    day = validate_day(day)
    m = members.where(F.col("dt") == F.lit(day)).drop("paymoney", "dt")
    reg = registrations.select(
        "uid",
        "dn",
        "appkey",
        "appregurl",
        "bdp_uuid",
        F.col("createtime").alias("reg_createtime"),
        "domain",
        "isranreg",
        "regsource",
        "regsourcename",
        F.col("websiteid").alias("_websiteid"),
    )
    ad = ads.select(F.col("adid").alias("ad_id"), "adname", "dn")
    site = sites.select(
        F.col("siteid").alias("_websiteid"),
        F.col("siteid"),
        "sitename",
        "siteurl",
        F.col("delete").alias("site_delete"),
        F.col("createtime").alias("site_createtime"),
        F.col("creator").alias("site_creator"),
        "dn",
    )
    vip = vip_levels.select(
        "vip_id", "vip_level", *[F.col(c).alias(f"vip_{c}") for c in VIP_PREFIXED], "dn"
    )
    # The member side reduced per member first; its keys are the day's members.
    member_side = (
        m.join(ad, ["ad_id", "dn"], "left")
        .groupBy(*MEMBER)
        .agg(first_by([F.col(c) for c in list(MEMBER_COLUMNS_IN_ORDER) + ["adname"]]).alias("_m"))
    )
    # Only members of the day get a row: registrations and payments of other
    # members are dropped before any aggregation.
    day_members = member_side.select(*MEMBER)
    reg = reg.join(day_members, MEMBER, "left_semi")
    # Payments reduced once per member and VIP id.
    pay_by_vip = (
        payment_amounts(payments)
        .join(day_members, MEMBER, "left_semi")
        .groupBy("uid", "dn", "vip_id")
        .agg(F.sum("amount").alias("_amount"))
    )
    # VIP levels reduced to one row per id, so that they never repeat a payment
    # and all payment columns of a member come from one aggregate.
    vip_cols = ["vip_level", *[f"vip_{c}" for c in VIP_PREFIXED]]
    levels = vip.groupBy(F.col("vip_id").alias("_pay_vip_id"), "dn").agg(
        F.max("vip_level").alias("_max_vip_level"),
        F.min("vip_start_time").alias("_min_vip_start_time"),
        F.max("vip_end_time").alias("_max_vip_end_time"),
        F.max("vip_last_modify_time").alias("_max_vip_last_modify_time"),
        F.max("vip_next_level").alias("_max_vip_next_level"),
        first_by([F.col(c) for c in ["vip_id", *vip_cols]]).alias("_level"),
    )
    paid = pay_by_vip.withColumnRenamed("vip_id", "_pay_vip_id").join(levels, ["_pay_vip_id", "dn"], "left")
    vip_id = F.col("_pay_vip_id") if typed else F.col("_level.vip_id")
    vip_side = paid.groupBy(*MEMBER).agg(
        F.sum("_amount").cast(MONEY_TOTAL).alias("paymoney"),
        F.max("_max_vip_level").alias("_max_vip_level"),
        F.min("_min_vip_start_time").alias("_min_vip_start_time"),
        F.max("_max_vip_end_time").alias("_max_vip_end_time"),
        F.max("_max_vip_last_modify_time").alias("_max_vip_last_modify_time"),
        F.max("_max_vip_next_level").alias("_max_vip_next_level"),
        first_by([vip_id.alias("vip_id"), *[F.col(f"_level.{c}").alias(c) for c in vip_cols]]).alias("_v"),
    )
    # "One joined row" is the least row of member x registration (with its
    # website) x paid VIP level in the column order below.  The three sides
    # are independent, so the least row of their product is the least row of
    # each side put together: each side is reduced per member first and no
    # product is ever formed, however many rows a member id has.
    member_cols = list(MEMBER_COLUMNS_IN_ORDER)
    reg_cols = ["appkey", "appregurl", "bdp_uuid", "domain", "isranreg", "regsource", "regsourcename"]
    site_cols = ["siteid", "sitename", "siteurl", "site_delete", "site_createtime", "site_creator"]
    reg_sites = reg.join(site, ["_websiteid", "dn"], "left")
    if typed:
        reg_sites = reg_sites.withColumn("siteid", F.col("_websiteid"))
    reg_side = reg_sites.groupBy(*MEMBER).agg(first_by([F.col(c) for c in ["reg_createtime", *reg_cols, *site_cols]]).alias("_r"))
    out = member_side.join(reg_side, MEMBER, "left").join(vip_side, MEMBER, "left")
    picked = {c: F.col(f"_m.{c}") for c in member_cols + ["adname"]}
    picked.update({c: F.col(f"_r.{c}") for c in ["reg_createtime", *reg_cols, *site_cols]})
    picked.update({c: F.col(f"_v.{c}") for c in ["vip_id", *vip_cols]})
    picked["vip_level"] = F.col("_max_vip_level")
    picked["vip_start_time"] = F.col("_min_vip_start_time")
    picked["vip_end_time"] = F.col("_max_vip_end_time")
    picked["vip_last_modify_time"] = F.col("_max_vip_last_modify_time")
    if not typed:
        picked["vip_next_level"] = F.col("_max_vip_next_level")
    picked["uid"] = F.col("uid")
    picked["dn"] = F.col("dn")
    picked["paymoney"] = F.coalesce(F.col("paymoney"), F.lit(0).cast(MONEY_TOTAL)) if typed else F.col("paymoney")
    picked["dt"] = F.lit(day)
    return out.select(*[picked[c].alias(c) for c in PROFILE_COLUMNS])


# ------------------------------------------------------------------ payments


def daily_member_payments(payments: DataFrame, vip_levels: DataFrame, day: str) -> DataFrame:
    """The day's payment total and highest VIP level per member, as an open version.

    Payments are inner-joined to VIP levels on ``(vip_id, dn)``: a payment
    without a VIP level drops out, and one matching k levels counts k times.
    """
    day = validate_day(day)
    pay = payment_amounts(payments.where(F.col("dt") == F.lit(day)))
    vip = vip_levels.select("vip_id", "vip_level", "dn")
    return (
        pay.join(vip, ["vip_id", "dn"])
        .groupBy(*MEMBER)
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("paymoney"), F.max("vip_level").alias("vip_level"))
        .select(
            "uid",
            "paymoney",
            "vip_level",
            F.lit(iso_day(day)).alias("start_time"),
            F.lit(OPEN_END).alias("end_time"),
            "dn",
        )
    )


def payment_days(payments: DataFrame, vip_levels: DataFrame) -> DataFrame:
    """Payment total and highest VIP level per member and day, starting on that day."""
    vip = vip_levels.select("vip_id", "vip_level", "dn")
    return (
        payment_amounts(payments.where("dt is not null")).join(vip, ["vip_id", "dn"])
        .groupBy("uid", "dn", "dt")
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("paymoney"), F.max("vip_level").alias("vip_level"))
        .select("uid", "paymoney", "vip_level", yyyymmdd_to_iso("dt").alias("start_time"), F.lit(OPEN_END).alias("end_time"), "dn")
    )


def payment_history(payments: DataFrame, vip_levels: DataFrame, day: str) -> DataFrame:
    """Type-2 history of cumulative payments for every paying day up to ``day``.

    Built in one pass: payments are reduced to one row per member and day
    first, then a window per member accumulates totals and closes intervals.
    Equal to merging the days one at a time in any order.
    """
    daily = payment_days(payments.where(F.col("dt") <= F.lit(validate_day(day))), vip_levels)
    return _history_columns(close_versions(daily, MEMBER, "paymoney"))


def _history_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "uid", F.col("paymoney").cast(MONEY_TOTAL).alias("paymoney"), "vip_level", "start_time", "end_time", "dn"
    )


def merge_payment_day(history: DataFrame, day_rows: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
    """Merge rows of :func:`daily_member_payments` or :func:`payment_days` into a history.

    ``replaced`` lists members and days (``dt``) whose versions go even if no row replaces them.
    """
    gone = None if replaced is None else replaced.select(*MEMBER, yyyymmdd_to_iso("dt").alias("start_time"))
    return _history_columns(
        merge_day(history.select(*HISTORY_COLUMNS), day_rows.select(*HISTORY_COLUMNS), MEMBER, "paymoney", replaced=gone)
    )


def open_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("end_time") == F.lit(OPEN_END))


def vip_level_distribution(history: DataFrame) -> DataFrame:
    """Members and cumulative money per site and VIP level of their open version."""
    return (
        open_versions(history)
        .groupBy("dn", "vip_level")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("paymoney").cast(MONEY_TOTAL).alias("paymoney"))
    )


def payment_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """The version valid on date ``as_of`` (``yyyy-MM-dd``): start <= as_of < end."""
    x = F.lit(as_of)
    return history.where((F.col("start_time") <= x) & (x < F.col("end_time"))).select(
        "uid", "dn", "paymoney", "vip_level", "start_time"
    )


def vip_level_changes(history: DataFrame) -> DataFrame:
    """Versions whose VIP level differs from the member's previous version."""
    w = Window.partitionBy(*MEMBER).orderBy("start_time")
    with_prev = history.select(
        "uid",
        "dn",
        "start_time",
        F.lag("vip_level").over(w).alias("old_level"),
        F.col("vip_level").alias("new_level"),
        F.row_number().over(w).alias("_n"),
    )
    return with_prev.where((F.col("_n") > 1) & ~F.col("old_level").eqNullSafe(F.col("new_level"))).drop("_n")


def top_spenders(history: DataFrame, k: int = 10) -> DataFrame:
    """The k highest cumulative totals per site (dense rank, ties included)."""
    ranked = dense_rank_within(open_versions(history), ["dn"], [F.col("paymoney").desc_nulls_last()], k)
    return ranked.select("uid", "dn", "paymoney", F.col("rk").cast("int").alias("rk"))


# ------------------------------------------------------------------ checks


def member_site_conflicts(members: DataFrame) -> DataFrame:
    """Member ids that occur on two or more sites, with the sorted site list."""
    per_site = members.select("uid", "dn").distinct()
    return (
        per_site.groupBy("uid")
        .agg(F.count(F.lit(1)).alias("sites"), F.array_join(F.array_sort(F.collect_list("dn")), ",").alias("dns"))
        .where(F.col("sites") >= 2)
    )


def registration_source_mix(registrations: DataFrame) -> DataFrame:
    """Registrations and distinct members per site and decoded source."""
    return registrations.groupBy("dn", "regsourcename").agg(
        F.count(F.lit(1)).alias("registrations"), F.countDistinct("uid").alias("members")
    )


def members_without_registration(members: DataFrame, registrations: DataFrame) -> DataFrame:
    """Members with no registration of the same uid on the same site."""
    return members.select("uid", "dn").distinct().join(registrations.select("uid", "dn"), MEMBER, "left_anti")


def distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted payment lines with identical raw lines counted once, with ``amount``."""
    lines = raw_lines(spark, data_dir, specs.PAYMENTS).distinct()
    parsed = parse_lines(lines, specs.PAYMENTS)
    return payment_amounts(accepted(parsed, specs.PAYMENTS))


def payments_unknown_vip(payments: DataFrame, vip_levels: DataFrame) -> DataFrame:
    """Payments whose VIP level id has no VIP level on the same site."""
    unknown = payments.join(vip_levels.select("vip_id", "dn"), ["vip_id", "dn"], "left_anti")
    return unknown.groupBy("dn", "vip_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY_TOTAL).alias("amount")
    )


def site_daily_revenue(payments: DataFrame) -> DataFrame:
    """Revenue, payments, payers and unreadable amounts per site and day."""
    ok = F.col("amount").isNotNull()
    return payments.groupBy("dt", "dn").agg(
        F.count(F.when(ok, F.lit(1))).alias("payments"),
        F.countDistinct(F.when(ok, F.col("uid"))).alias("payers"),
        F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
        F.count(F.when(~ok, F.lit(1))).alias("bad"),
    )


def advert_revenue(profiles: DataFrame, payments: DataFrame, ads: DataFrame) -> DataFrame:
    """Members, payers and revenue of each advert and site.

    ``profiles`` holds one row per member; ``payments`` are summed per member
    before they join it, so each counts for one advert.
    """
    paid = payments.groupBy(*MEMBER).agg(F.sum("amount").alias("amount"))
    names = ads.groupBy(F.col("adid").alias("ad_id"), "dn").agg(F.min("adname").alias("adname"))
    won = profiles.select("ad_id", *MEMBER).join(paid, MEMBER, "left").groupBy("ad_id", "dn").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("amount").alias("payers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
    )
    return won.join(names, ["ad_id", "dn"], "left").select("ad_id", "dn", "adname", "members", "payers", "revenue")


def latest_profiles(member_rows: DataFrame) -> DataFrame:
    """One current profile per member: greatest ``dt``, then greatest raw line.

    ``member_rows`` are parsed member lines (typed columns plus ``line``).
    """
    cols = specs.MEMBERS.columns
    best = member_rows.groupBy(*MEMBER).agg(F.max(F.struct("dt", "line", *[c for c in cols if c not in ("uid", "dn", "dt")])).alias("_b"))
    return best.select(*[(F.col(c) if c in MEMBER else F.col(f"_b.{c}")).alias(c) for c in cols])


def merge_latest_profiles(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of whole days into the current profiles.

    The batch's best row of a member replaces the current one unless the
    current row is from a later day.  Because a batch holds every line of its
    days, this equals one pass over all days.
    """
    cols = specs.MEMBERS.columns
    best = latest_profiles(batch).select(*cols)
    cur = current.select(*cols)
    keep_current = cur.join(best.select("uid", "dn", F.col("dt").alias("_bdt")), MEMBER, "left").where(
        F.col("_bdt").isNull() | (F.col("dt") > F.col("_bdt"))
    ).select(*cols)
    take_batch = best.join(cur.select("uid", "dn", F.col("dt").alias("_cdt")), MEMBER, "left").where(
        F.col("_cdt").isNull() | (F.col("dt") >= F.col("_cdt"))
    ).select(*cols)
    return keep_current.unionByName(take_batch)


def parsed_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted member lines typed and masked, keeping the raw line for ordering."""
    parsed = parse_lines(raw_lines(spark, data_dir, specs.MEMBERS), specs.MEMBERS)
    return select_rows(parsed, lambda r: r["_reason"].isNull(), ["line", *specs.MEMBERS.columns]).drop("_reason")


def load_member_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six member-side typed tables."""
    return {s.name: load_log(spark, data_dir, s) for s in specs.MEMBER_SPECS}
