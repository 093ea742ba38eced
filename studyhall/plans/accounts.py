"""Member accounts that belong together, found by the contacts they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhall.operators.components import components
from studyhall.sources.loads import accepted, parse_lines
from studyhall.sources.specs import MEMBERS, Field, LogSpec

LEAST_PHONE_LENGTH = 11
# Member lines with the contacts as logged; the int fields decide which lines are accepted.
CONTACTS = LogSpec(
    "contacts",
    MEMBERS.table,
    None,
    (*MEMBERS.int_fields, Field("phone", "trim"), Field("email", "trim"), Field("dn"), Field("logged_uid", keys=("uid",))),
)


def linked_accounts(member_lines: DataFrame) -> DataFrame:
    """Group of every account: ``uid, dn, group_uid, group_dn, accounts``.

    Accounts (a uid on a site) are linked if any of their lines share a phone
    number or a mail address.  A group is named by its least account, sites
    ordered as text with a missing one first.  Each account is linked to the
    least one with the same contact, so a contact shared by many makes no more
    links than it has accounts, and no contact is ever written.
    """
    lines = accepted(parse_lines(member_lines, CONTACTS), CONTACTS).where("logged_uid is not null")
    phone = F.when(F.char_length("phone") >= LEAST_PHONE_LENGTH, F.concat(F.lit("phone "), "phone"))
    email = F.when(F.contains("email", F.lit("@")), F.concat(F.lit("email "), F.lower("email")))
    held = lines.select(F.struct("uid", "dn").alias("account"), F.explode(F.array(phone, email)).alias("contact")).distinct()
    least = held.where("contact is not null").groupBy("contact").agg(F.min("account").alias("least"))
    links = held.join(least, "contact").select("account", "least")
    roots = components(links).select(F.col("node").alias("account"), "root")
    grouped = held.select("account").distinct().join(roots, "account", "left").select(
        "account", F.coalesce("root", "account").alias("group")
    )
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("accounts"))
    return grouped.join(sizes, "group").select(
        "account.uid", "account.dn", F.col("group.uid").alias("group_uid"), F.col("group.dn").alias("group_dn"), "accounts"
    )
