"""What conversations share from their start: a tree of all their beginnings.

Identical conversations are collapsed first, into one sequence with a weight
and the list of conversations that end there; everything after works on the
distinct sequences.  Those that no other one continues, found by an anti-join
with all proper beginnings, are the leaves.  A node's figures are sums over
the sequences that pass through it, weighted and partly added up before each
shuffle, so a beginning that most conversations share is no hot spot.

Texts are hashed where they are read.  A beginning is known by 128 bits that
combine the hashes of its turns with their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["depth", "a", "b"]  # of a node
ABOVE = ["depth_above", "a_above", "b_above"]  # of its parent


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0: the node, its parent, and words so far, here and in all."""
    hashed = lambda seed: F.xxhash64(F.lit(seed), "role", "text")
    text = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = text.select("conv_id", F.lit(1).alias("said"), "turn", hashed(1).alias("x"), hashed(2).alias("y"),
                       F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    start = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"), F.lit(0).cast("long").alias("words"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("said", F.asc_nulls_first("turn"), "x", "y")
    rows = said.unionByName(start).withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    placed = lambda *of: F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(*of))
    rows = rows.select("conv_id", "depth", "words", placed("depth", "x", "y").alias("x"), placed("y", "depth", "x").alias("y"))
    order = whole.orderBy("depth")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("conv_id", "depth", "words", F.bit_xor("x").over(upto).alias("a"), F.bit_xor("y").over(upto).alias("b"),
                       F.sum("words").over(upto).alias("words_upto"), F.sum("words").over(whole).alias("words_in_all"),
                       F.max("depth").over(whole).alias("length"))
    return rows.select("*", *[F.lag(c).over(order).alias(above) for c, above in zip(KEY, ABOVE)])


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows of one node as one row with the list of their conversations."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by(KEY, use_threads=False).aggregate([("conv_id", "min"), ("conv_id", "list")])
        if len(table):
            yield table.select([*KEY, "conv_id_min", "conv_id_list"]).rename_columns([*KEY, "first", "conv_ids"]) \
                .combine_chunks().to_batches()[0]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the lists of conversations that end at a node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation's
    turns follow by ``turn``, null first; those that share it follow in an
    order that depends only on what they say.  A null role or text counts as
    empty.  ``conversations`` names all ``conv_id``, where some may have no turn:
    they end at the root.  Other columns are ignored, an empty table has no nodes.

    Nodes: ``conv_id`` (the smallest that begins like this) and ``depth`` name a
    node, ``parent_conv_id`` its parent at the depth above; ``n_convs``,
    ``n_children``, ``n_leaves``; ``saved_tokens``: words that need not be
    repeated if every turn of the subtree is kept once.
    Ends: ``conv_id`` and ``depth`` of a node and a part of the ``conv_ids`` that end
    there, in order; ``first`` orders a node's parts.
    """
    path = staged(_beginnings(turns, turns if conversations is None else conversations), "beginnings")
    last = path.where("depth = length")
    sequences = last.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    leaves = sequences.join(path.where("depth < length").select(*KEY).distinct(), KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.select("conv_id", "n").join(leaves, "conv_id", "left")
    rest = (F.col("words_in_all") - F.col("words_upto") + F.col("words")).alias("rest")  # words from this turn on
    rows = staged(path.join(weighted, "conv_id").select("conv_id", *KEY, *ABOVE, "words", rest, "n", "leaf"), "sequences")

    named = rows.groupBy(*KEY).agg(F.min("conv_id").alias("first"), F.first("words").alias("words"))
    # A node belongs to the sequence that names it.  What a sequence has below a
    # node, each turn once, is the part of its rest that belongs to it.
    own = named.groupBy(F.col("first").alias("conv_id")).agg(F.sum("words").alias("own"))
    once = F.least("rest", F.coalesce("own", F.lit(0)))
    nodes = staged(rows.join(own, "conv_id", "left").groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("n") * F.col("rest") - once).alias("saved_tokens"), *[F.first(c).alias(c) for c in ABOVE]), "nodes")

    kids = nodes.where("depth > 0").groupBy(*[F.col(c).alias(k) for c, k in zip(ABOVE, KEY)]).agg(F.count(F.lit(1)).alias("kids"))
    parents = nodes.select(*[F.col(k).alias(c) for k, c in zip(KEY, ABOVE)], F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(kids, KEY, "left").join(parents, ABOVE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("kids", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")

    kind = turns.schema["conv_id"].dataType.simpleString()
    ends = last.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id") \
        .mapInArrow(_lists, f"depth bigint, a bigint, b bigint, first {kind}, conv_ids array<{kind}>")
    return tree, ends.join(nodes.select(*KEY, "conv_id"), KEY).select("conv_id", "depth", "first", "conv_ids")

