"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are built on a bounded sample; every vector is then filed under its leaf
in each tree.  A query walks all trees through one priority queue, the most
promising branch first, until it has visited a given share of all leaves.  Vectors
filed in those leaves are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyhall.llm.shared import with_code
from studyhall.sources.tables import written

TREES = 12
# Vectors in a leaf, about.
LEAF_SIZE = 256
# Share of all trees' leaves that a query visits, so that recall holds as the table
# grows, and the least number of them, for small tables.
SHARE_VISITED = 0.072
LEAST_VISITED = 220
# Vectors that the trees are built on, at most about; a leaf needs a few of them.
SAMPLE = 50_000
LEAST_PER_LEAF = 8
# Copies of vectors, one for each of their leaves, that a task hands on at a time.
COPIES_AT_ONCE = 8192
# Pairs of a query and a vector that are compared at a time.
PAIRS_AT_ONCE = 16_384
FILED = pa.schema({"leaf": pa.int64(), "id": pa.int64(), "vector": pa.list_(pa.float64())})


class Forest:
    """Trees of hyperplanes; leaves are numbered over all trees.

    Inner products become angles by one more coordinate that gives all vectors
    the length ``longest``.
    """

    def __init__(self, sample: np.ndarray, longest: float, leaf_size: int, trees: int = TREES, seed: int = 0) -> None:
        self.longest, self.random = longest, np.random.default_rng(seed)
        points = self.lifted(sample)
        self.planes: list[np.ndarray] = []
        self.cuts: list[float] = []
        self.children: list[tuple[int, int]] = []  # an inner node's number, or -1 - leaf
        self.leaves = 0
        self.roots = [self._grow(points, leaf_size) for _ in range(trees)]
        self.normals = np.array(self.planes).reshape(len(self.planes), points.shape[1])

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0.0))
        return np.column_stack((vectors, rest))

    def _grow(self, points: np.ndarray, leaf_size: int) -> int:
        if len(points) > leaf_size:
            a, b = self.random.choice(len(points), 2, replace=False)
            plane = points[a] - points[b]
            along = points @ plane
            cut = float(np.median(along))
            right = along > cut
            if 0 < right.sum() < len(points):
                node = len(self.planes)
                self.planes.append(plane / np.linalg.norm(plane))
                self.cuts.append(cut / float(np.linalg.norm(plane)))
                self.children.append((0, 0))
                self.children[node] = (self._grow(points[~right], leaf_size), self._grow(points[right], leaf_size))
                return node
        self.leaves += 1
        return -self.leaves

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree: one row per vector."""
        points = self.lifted(vectors)
        out = np.zeros((len(points), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            pending = [(root, np.arange(len(points)))]
            while pending:
                node, rows = pending.pop()
                if node < 0:
                    out[rows, tree] = -1 - node
                elif len(rows):
                    right = points[rows] @ self.normals[node] > self.cuts[node]
                    pending += [(self.children[node][0], rows[~right]), (self.children[node][1], rows[right])]
        return out

    def search(self, query: np.ndarray, visits: int) -> list[int]:
        """The most promising leaves for a query, over all trees."""
        point = np.append(query * (self.longest / np.linalg.norm(query)), 0.0)
        queue = [(-np.inf, root) for root in self.roots]
        found: list[int] = []
        while queue and len(found) < visits:
            margin, node = heappop(queue)
            if node < 0:
                found.append(-1 - node)
                continue
            side = float(point @ self.normals[node]) - self.cuts[node]
            left, right = self.children[node]
            heappush(queue, (max(margin, side), left))
            heappush(queue, (max(margin, -side), right))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _spread(batches: Iterator[pa.RecordBatch], leaves_of: Callable[[np.ndarray], Iterable]) -> Iterator[pa.RecordBatch]:
    """A copy of every vector for each of its leaves.

    The leaves of a query grow in number with the table, so copies are made and handed on some at a time.
    """
    for batch in batches:
        rows, leaves, held = [], [], 0
        for row, own in enumerate(leaves_of(_matrix(batch.column(1)))):
            rows.append(np.full(len(own), row))
            leaves.append(np.asarray(own, np.int64))
            held += len(own)
            if held >= COPIES_AT_ONCE or row == len(batch) - 1:
                places = pa.array(np.concatenate(rows))
                columns = [pa.array(np.concatenate(leaves)), batch.column(0).take(places), batch.column(1).take(places)]
                yield pa.RecordBatch.from_arrays(columns, schema=FILED)
                rows, leaves, held = [], [], 0


def _nearest_in_leaf(k: int):
    """Function for a leaf's queries and vectors that returns each query's ``k`` nearest there."""

    def nearest(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids, asked = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(ids) and len(asked):
            stored, wanted = _matrix(vectors.column("vector")), _matrix(queries.column("vector"))
            block = max(1, PAIRS_AT_ONCE // len(ids))
            for start in range(0, len(asked), block):
                # A pair's sum is the same to the last bit in every leaf, unlike that of a matrix product.
                scores = np.einsum("ij,kj->ki", stored, wanted[start : start + block])
                least = np.partition(scores, -k, axis=1)[:, -k, None] if len(ids) > k else -np.inf
                query, place = np.nonzero(scores >= least)
                found, score = ids[place], scores[query, place]
                if len(query) > k * len(scores):  # ties for the last place
                    order = np.lexsort((found, -score, query))
                    order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
                    query, found, score = query[order], found[order], score[order]
                out.append((asked[start + query], found, score))
        return pa.table([np.concatenate(x) for x in zip(*out)], names=["query", "id", "score"])

    return nearest


def nearest_neighbours(
    table: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding", visits: int | None = None
) -> DataFrame:
    """The ``k`` nearest other rows of every query row by inner product.

    ``is_query`` is a condition on ``table``'s columns.  Returns ``query_id``,
    ``rank`` (from 1), the neighbour's key and ``score``, the inner product in double precision;
    ties go to the smaller key.  Vectors that are null, zero, of another length
    than most, or hold a null, NaN or infinite component take no part.  ``visits``
    is the number of leaves a query visits, by default a fixed share of them.  Equal
    vectors are filed and searched once and share the result, each without itself.
    Keys must be whole numbers without repeats; other columns are ignored.
    """
    rows = with_code(table).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    sound = rows.where(F.col("vector").isNotNull() & finite).withColumn("square", length).where("square > 0 and square < double('inf')")
    shape = sound.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max("square").alias("longest"))
    usual = shape.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return sound.select(
            F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(key), F.lit(0.0).alias("score")
        )
    sound = sound.where(F.size("vector") == usual.size).withColumn("hash", F.xxhash64("vector"))
    # Of equal vectors, k + 1 with the smallest keys can be among k neighbours; the first stands for all.
    same = Window.partitionBy("hash", "vector").orderBy("id")
    members = written(
        sound.withColumn("place", F.row_number().over(same))
        .withColumn("first", F.min("id").over(same))
        .where((F.col("place") <= k + 1) | F.col("asks"))
        .select("id", "vector", "asks", "place", "first"),
        "vectors",
    )
    distinct = members.where("place = 1").select("id", "vector")
    draw = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    sample = distinct.where(draw < min(1.0, SAMPLE / usual.n)).orderBy("id").toArrow()
    points = _matrix(sample.column("vector")) if len(sample) else np.zeros((0, usual.size))
    leaf_size = max(LEAST_PER_LEAF, round(LEAF_SIZE * len(points) / usual.n))
    forest = Forest(points, float(np.sqrt(usual.longest)), leaf_size)
    if visits is None:
        visits = max(LEAST_VISITED, round(SHARE_VISITED * forest.leaves))
    kind = "leaf long, id long, vector array<double>"
    filed = distinct.mapInArrow(lambda b: _spread(b, forest.file), kind)
    asking = members.where("asks").select(F.col("first").alias("id")).distinct()
    queries = distinct.join(asking, "id", "left_semi").mapInArrow(
        lambda b: _spread(b, lambda vectors: (forest.search(v, visits) for v in vectors)), kind
    )
    found = queries.groupBy("leaf").cogroup(filed.groupBy("leaf")).applyInArrow(
        _nearest_in_leaf(k + 1), "query long, id long, score double"
    )
    # From the nearest distinct vectors to all rows that hold them.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    # Repeats from several trees share a rank, so all but the best hits can be left out before repeats are removed.
    classes = found.withColumn("place", F.dense_rank().over(best)).where(F.col("place") <= k + 1).distinct()
    holders = members.where(F.col("place") <= k + 1).select(F.col("id").alias("holder"), F.col("first").alias("id"))
    rows_found = classes.join(holders, "id").select("query", F.struct((-F.col("score")).alias("minus"), "holder").alias("hit"))
    lists = rows_found.groupBy("query").agg(F.slice(F.sort_array(F.collect_list("hit")), 1, k + 1).alias("hits"))
    asked = members.where("asks").select(F.col("id").alias("query_id"), F.col("first").alias("query"))
    own = F.slice(F.filter("hits", lambda h: h["holder"] != F.col("query_id")), 1, k)
    return asked.join(lists, "query").select("query_id", F.posexplode(own).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.holder").alias(key), (-F.col("hit.minus")).alias("score")
    )
