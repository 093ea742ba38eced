"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

The trie is built by the recursion of van Emde Boas.  Sequences of turns are cut at
half of the trie's depth; equal upper halves become one, and the name of a cut prefix
is the root of the lower halves that follow it.  Upper trie and lower forests are then
cut in the same way, all of them in one table, until every piece is a single turn: a
node.  On the way back, tries of growing depth are joined again: the totals of each
lower trie are grafted onto the node that it hangs from and that node's ancestors in
the upper one.  The number of steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyhall.llm.shared import with_code
from studyhall.sources.tables import written

WORD = r"[^\x20\x09-\x0D]+"
# Conversation ids are joined in ranges of this width before they are hashed, so no list of them is held whole.
ID_RANGE = 1024


def gather_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, a list of ``role`` and ``text`` ordered by turn.

    A null turn comes first, null roles and texts become empty, and equal turn
    numbers are ordered by role and text.  Repeated rows are turns of their own.
    """
    fields = [F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text")))]
    ordered = F.array_sort(F.collect_list(F.struct(*fields)))
    return rows.groupBy(conversation).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _name(*parts: Column) -> Column:
    """128-bit name of a sequence of names."""
    return F.unhex(F.md5(F.concat(*parts)))


def _cut(pieces: DataFrame, half: int) -> DataFrame:
    """Cut pieces after ``half`` turns; equal pieces under the same root become one."""
    size = F.size("turns")
    upper = F.slice("turns", 1, half)
    joined = F.aggregate(upper, F.lit(b""), lambda before, turn: F.concat(before, turn["name"]))
    named = pieces.withColumn("middle", F.when(size >= half, _name(F.col("root"), joined)))
    above = F.struct("root", "depth", upper.alias("turns"), F.col("middle").alias("end"), F.when(size <= half, F.col("last_of")).alias("last_of"))
    below = F.struct(
        F.col("middle").alias("root"),
        (F.col("depth") + half).alias("depth"),
        F.slice("turns", half + 1, half).alias("turns"),
        "end",
        "last_of",
    )
    both = F.when(size > half, F.array(above, below)).otherwise(F.array(above))
    dealt = named.select(F.explode(both).alias("piece"), "n_convs", "conv_id").select("piece.*", "n_convs", "conv_id")
    return dealt.groupBy("root", "depth", "turns", "end").agg(
        F.max("last_of").alias("last_of"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )


def _nodes(sequences: DataFrame) -> DataFrame:
    """All nodes but the root: ``name``, ``root`` (the parent's name), ``depth``, ``words`` and the conversations through them.

    ``last_of`` names the sequence that ends at the node, by its smallest conversation.
    """
    longest = sequences.agg(F.max(F.size("turns"))).first()[0] or 0
    half = 1 << longest.bit_length() >> 1
    pieces = sequences.where(F.size("turns") > 0).select(
        F.lit(b"").alias("root"), F.lit(0).alias("depth"), "turns", F.lit(None).cast("binary").alias("end"),
        F.col("conv_id").alias("last_of"), "n_convs", "conv_id",
    )
    while half:
        pieces = _cut(pieces, half)
        half //= 2
    return pieces.select(
        F.col("end").alias("name"), "root", (F.col("depth") + 1).alias("depth"), F.col("turns")[0]["words"].alias("words"),
        "n_convs", "conv_id", "last_of",
    )


def _sums(*names: str) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def _graft(nodes: DataFrame) -> DataFrame:
    """Totals ``n_leaves`` and ``saved_tokens`` of every subtree, by ``name``, from the nodes' own values.

    Tries of depth 1, 2, 4 ... are joined in pairs.  ``chains`` holds the deepest
    nodes of the present tries with their ancestors there, and the ``root`` above.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    kept = ["name", "root", "depth"]
    totals = [nodes.select(*kept, "n_leaves", "saved_tokens")]
    chains = nodes.select(*kept, F.array(F.struct(*kept)).alias("chain"))
    half = 1
    while half < deepest:
        hanging = reduce(DataFrame.unionByName, totals).where((F.col("depth") - 1) % (2 * half) == half)
        lower = hanging.groupBy(F.col("root").alias("name")).agg(*_sums("n_leaves", "saved_tokens"))
        grafted = lower.join(chains.select("name", "chain"), "name").select(F.explode("chain").alias("node"), "n_leaves", "saved_tokens")
        summed = grafted.select("node.*", "n_leaves", "saved_tokens").groupBy(*kept).agg(*_sums("n_leaves", "saved_tokens"))
        totals.append(written(summed, "trie-totals"))
        upper = chains.select(F.col("name").alias("root"), F.col("root").alias("above"), F.col("chain").alias("before"))
        joined = chains.where(F.col("depth") % (2 * half) == 0).join(upper, "root")
        chains = written(joined.select("name", F.col("above").alias("root"), "depth", F.concat("before", "chain").alias("chain")), "trie-chains")
        half *= 2
    whole = reduce(DataFrame.unionByName, totals)
    top = whole.where("depth = 1").select(F.col("root").alias("name"), "n_leaves", "saved_tokens")
    return whole.select("name", "n_leaves", "saved_tokens").union(top).groupBy("name").agg(*_sums("n_leaves", "saved_tokens"))


def _id_digests(conversations: DataFrame) -> DataFrame:
    """SHA-256 of the ids of equal conversations (``sequence``), ascending and joined by commas, and the smallest of them."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first, digest = None, None, None
        done: list[tuple] = []
        for batch in rows:
            for sequence, least, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if sequence != current:
                    if current is not None:
                        done.append((first, digest.hexdigest()))
                    current, first, digest = sequence, least, sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.string()))], names=["last_of", "ends_sha256"])
            done = []
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([digest.hexdigest()])], names=["last_of", "ends_sha256"])

    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = conversations.groupBy("sequence", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.min("conv_id").alias("least"), F.array_join(ids, ",").alias("ids")
    )
    ordered = with_code(ranges).repartition("sequence").sortWithinPartitions("sequence", "range")
    return ordered.select("sequence", "least", "ids").mapInArrow(batches, "last_of long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, conversation: str = "conv_id", turns: str = "turns") -> DataFrame:
    """All distinct beginnings of conversations, from the empty one (depth 0) on.

    ``conversations`` has an integer id, each once, and a list of turns with
    ``role`` and ``text``, as :func:`gather_turns` returns them; the list may be
    empty or null.  Each distinct sequence of a conversation's first ``depth`` turns
    is a node:

    * ``conv_id``: the smallest conversation that starts with it; ``parent_conv_id``: that of its parent;
    * ``n_convs``: the conversations that start with it; ``n_children``: its longer neighbours;
    * ``n_leaves``: the nodes without children in its subtree, itself included;
    * ``saved_tokens``: the words that storing each node's last turn once saves, over its subtree;
    * ``ends_sha256``: SHA-256 of the ids of conversations that end there, ascending and joined by commas.

    No conversations give no nodes.  A conversation is held as a list of 20 bytes or so a turn.
    """
    turn = lambda t: F.struct(
        _name(F.encode(F.concat(F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), "utf-8")).alias("name"),
        F.regexp_count(t["text"], F.lit(WORD)).alias("words"),
    )
    empty = F.array().cast("array<struct<name: binary, words: int>>")
    named = conversations.select(
        F.col(conversation).cast("long").alias("conv_id"), F.coalesce(F.transform(turns, turn), empty).alias("turns")
    )
    named = written(named, "trie-conversations")
    sequences = named.groupBy("turns").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    root = sequences.agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min(F.when(F.size("turns") == 0, F.col("conv_id"))).alias("last_of")
    ).where("n_convs > 0").select(
        F.lit(b"").alias("name"), F.lit(None).cast("binary").alias("root"), F.lit(0).alias("depth"), F.lit(0).alias("words"), "n_convs", "conv_id", "last_of"
    )
    nodes = written(_nodes(sequences).union(root), "trie-nodes")
    children = nodes.groupBy(F.col("root").alias("name")).agg(F.count("*").alias("n_children"))
    own = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    own = written(
        own.withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")),
        "trie-own",
    )
    totals = _graft(own.where("depth > 0"))
    parents = nodes.select(F.col("name").alias("root"), F.col("conv_id").alias("parent_conv_id"))
    sequence = F.md5(F.aggregate("turns", F.lit(b""), lambda before, t: F.concat(before, t["name"])))
    ends = _id_digests(named.select(sequence.alias("sequence"), "conv_id"))
    lone = own.select("name", "root", "depth", "n_convs", "conv_id", "last_of", "n_children")
    return (
        lone.join(totals, "name", "left").join(parents, "root", "left").join(ends, "last_of", "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
            F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
