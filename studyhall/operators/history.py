"""Type-2 (SCD2) history of cumulative values, rebuilt or merged a day at a time.

A history row is a version ``(key..., start_time, end_time, total, attrs...)``:
``total`` is cumulative over the key's versions, intervals are half-open and
the last one ends on ``9999-12-31``.  Rebuilding and merging are both window
computations over ``key`` ordered by ``start_time``; the window only ever sees
one row per key and day, so no group grows with the number of raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"


def close_versions(daily: DataFrame, key: list[str], amount: str, start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Daily amounts -> versions with running totals and half-open intervals.

    ``daily`` holds one row per key and start day with that day's amount.
    The running total ignores NULL amounts (NULL while all are NULL).
    """
    w = Window.partitionBy(*key).orderBy(start)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(amount, F.sum(amount).over(running)).withColumn(
        end, F.coalesce(F.lead(start).over(w), F.lit(OPEN_END))
    )


def daily_amounts(history: DataFrame, key: list[str], amount: str, start: str = "start_time") -> DataFrame:
    """Recover each version's own amount from the cumulative totals.

    ``daily = total - previous total`` (the first version keeps its total); a
    version whose total stays NULL keeps NULL.
    """
    w = Window.partitionBy(*key).orderBy(start)
    prev = F.lag(amount).over(w)
    own = F.when(prev.isNull(), F.col(amount)).otherwise(F.col(amount) - prev)
    return history.withColumn(amount, own.cast(history.schema[amount].dataType))


def merge_day(
    history: DataFrame,
    day_rows: DataFrame,
    key: list[str],
    amount: str,
    start: str = "start_time",
    end: str = "end_time",
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Merge days' versions into a history.

    A version with the same key and start day is replaced (so replaying a day
    changes nothing).  ``replaced`` lists keys and start days whose versions go even
    if ``day_rows`` has none for them; it must cover those of ``day_rows``.  Later versions of the affected keys re-close and
    re-accumulate.  Keys untouched by the day keep their rows as they are,
    so only the affected keys are shuffled through the window.
    """
    cols = history.columns
    replaced = day_rows if replaced is None else replaced
    touched = replaced.select(*key).distinct()
    affected = history.join(touched, key, "left_semi")
    untouched = history.join(touched, key, "left_anti")
    own = daily_amounts(affected, key, amount, start).drop(end)
    kept = own.join(replaced.select(*key, start), key + [start], "left_anti")
    new_daily = kept.unionByName(day_rows.drop(end) if end in day_rows.columns else day_rows)
    rebuilt = close_versions(new_daily, key, amount, start, end).select(*cols)
    return untouched.select(*cols).unionByName(rebuilt)
