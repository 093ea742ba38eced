"""Site-scoped joins.

Every id in the warehouse is only meaningful within a tenant site (``dn``)
and, for snapshots, a day (``dt``), so joins always add those columns to the
key.  No join is hinted: the dimension sides are small and adaptive query
execution converts a sort-merge join into a broadcast join only after it has
measured the materialised size of a side, which is the size check; beyond the
threshold the shuffle join remains, and skewed partitions (a hot paper view)
are split by the adaptive skew-join rule.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def site_join(left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner", scope: Iterable[str] = ("dn",)) -> DataFrame:
    """Join on ``keys`` plus the scope columns; key columns appear once."""
    on = list(keys) + [s for s in scope if s not in keys]
    return left.join(right, on=on, how=how)


def count_matches(dim: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows of a dimension per key: how many times a fact row fans out on it."""
    return dim.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
