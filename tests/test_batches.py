"""Named tables fed batch by batch, text logs, and accounts linked by contacts."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from studyhall import jobs
from studyhall.plans import accounts, batches
from studyhall.sources import specs
from studyhall.sources.loads import raw_lines, rejected_lines

KEY = b"0123456789abcdef"


def _lines(spark, rows):
    return spark.createDataFrame([(r if isinstance(r, str) else json.dumps(r),) for r in rows], "line string")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_accounts_are_linked_through_shared_contacts(spark):
    # Made-up contacts.
    lines = _lines(spark, [
        {"uid": "5", "dn": "a", "phone": " 13800000001", "email": "X@mail.test"},
        {"uid": "4", "dn": "b", "email": "x@MAIL.test "},
        {"uid": "4", "phone": "13800000002"},
        {"uid": "4", "dn": "b", "phone": "13800000002"},
        {"uid": "6", "dn": "a", "phone": "1380000", "email": "none"},
        {"uid": "7", "dn": "a", "phone": "1380000", "email": "none"},
        {"dn": "a", "phone": "13800000001"},
        "cut off {",
    ])
    got = {(r.uid, r.dn): (r.group_uid, r.group_dn, r.accounts) for r in accounts.linked_accounts(lines).collect()}
    group = (4, None, 3)
    assert got == {(5, "a"): group, (4, "b"): group, (4, None): group, (6, "a"): (6, "a", 1), (7, "a"): (7, "a", 1)}
    assert accounts.linked_accounts(lines.limit(0)).count() == 0


def test_linked_accounts_equal_a_search_from_each_account(spark, odd_dir):
    held, holders = {}, {}
    for row in jobs.load_log(spark, odd_dir, accounts.CONTACTS).where("logged_uid is not null").collect():
        own = held.setdefault((row.uid, row.dn), set())
        if row.phone and len(row.phone) >= 11:
            own.add(row.phone)
        if row.email and "@" in row.email:
            own.add(row.email.lower())
        for contact in own:
            holders.setdefault(contact, set()).add((row.uid, row.dn))
    expected = {}
    for account in held:
        if account not in expected:
            group, pending = {account}, [account]
            while pending:
                new = {a for contact in held[pending.pop()] for a in holders[contact]} - group
                group |= new
                pending += new
            least = min(group, key=lambda a: (a[0], a[1] is not None, a[1] or ""))
            expected |= {a: (*least, len(group)) for a in group}
    got = jobs.linked_accounts(spark, odd_dir).collect()
    assert len(got) == len(expected)
    assert {(r.uid, r.dn): (r.group_uid, r.group_dn, r.accounts) for r in got} == expected


def test_rejected_lines_hide_personal_values(spark):
    # Made-up values in broken lines.
    lines = _lines(spark, ['{"uid":"1","phone":"13800000001","fullname":"A \\"B\\" C","qq":"5"', '{"phone": 13800000001,"password":"secr'])
    hidden = [r[0] for r in lines.select(batches.hide_values(F.col("line"))).collect()]
    assert hidden == ['{"uid":"1","phone":"******","fullname":"******","qq":"5"', '{"phone": "******","password":"******"']
