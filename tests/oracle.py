"""Compare a Spark job's rows with its reference SQL run by DuckDB."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import tempfile

import duckdb

RAW_TABLES = ("answer_log", "member_lines", "reg_lines", "payment_lines", "dim_lines")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # Spill to a fresh scratch folder, never into the working directory.
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='run-duckdb-', dir='/tmp')}'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Order-insensitive comparison of rows (as multisets); returns (ok, message)."""
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(con.execute(sql).fetchall())
    if got == want:
        return True, f"{sum(got.values())} rows match"
    missing = want - got
    extra = got - want
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
