"""The trie of conversations that begin with the same turns.

A node stands for a sequence of first turns that at least one conversation
has. Its key is formed from the hashes of those turns with their places, so a
running aggregate gives the keys of all prefixes of a conversation of any length.

Conversations are first grouped by whole blocks of ``BLOCK`` turns: all that
share a block's start and end count as one from there on, so an opening that a
third of all conversations have is no burden to one task. Single turns are
compared only in blocks where conversations with the same start part ways.

Every node is owned by its smallest member. Since the members of a node own
nothing above it but what its own owner has there, sums over subtrees are sums
over members, and need no walk from level to level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import written


BLOCK = 4
WORD = r"[^\x20\x09-\x0D]+"
ROOT = "named_struct('a', 0L, 'b', 0L)"


def numbered_turns(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv_id, depth from 1, node, parent, words) of every turn that belongs to a conversation."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).alias("conv_id"), F.col(turn).alias("turn"), F.xxhash64(F.lit(0), *said).alias("a"),
        F.xxhash64(F.lit(1), *said).alias("b"), F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    for part in "ab":
        placed = placed.withColumn(part, F.xxhash64("depth", part)).withColumn(
            f"to_{part}", F.bit_xor(part).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return placed.select(
        "conv_id", "depth", F.struct(F.col("to_a").alias("a"), F.col("to_b").alias("b")).alias("node"),
        F.struct(F.col("to_a").bitwiseXOR(F.col("a")).alias("a"),
                 F.col("to_b").bitwiseXOR(F.col("b")).alias("b")).alias("parent"), "words")


def per_node(blocks: DataFrame, **values: tuple[Column, Callable[[str], Column]]) -> DataFrame:
    """For every node below the root: depth, parent, words and each of ``values``, gathered over its members.

    A value is a column of ``blocks`` and the function that gathers it, which
    must also gather its own results, as a sum or a minimum does.
    """
    shared = blocks.withColumns({name: column for name, (column, _) in values.items()}).groupBy("start", "end").agg(
        F.first("steps").alias("steps"), *[gather(name).alias(name) for name, (_, gather) in values.items()])
    one_way = shared.groupBy("start").agg(F.min("end").alias("end"), F.max("end").alias("last")).where(
        F.col("end") == F.col("last")).select("start", "end", F.lit(True).alias("together"))
    steps = shared.join(one_way, ["start", "end"], "left").select(
        F.coalesce("together", F.lit(False)).alias("together"), F.explode("steps").alias("step"), *values)
    columns = ["step.node", "step.depth", "step.parent", "step.words"]
    parted = steps.where(~F.col("together")).select(*columns, *values).groupBy("node", "depth", "parent", "words").agg(
        *[gather(name).alias(name) for name, (_, gather) in values.items()])
    return steps.where("together").select(*columns, *values).unionByName(parted)


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the ids of the conversations that end at each node, however many."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            rows = zip(zip(batch["a"].to_pylist(), batch["b"].to_pylist()), batch["conv_id"].to_pylist())
            for key, run in groupby(rows, lambda row: row[0]):
                ids = ",".join(conv for _, conv in run).encode()
                if key == node:
                    sha.update(b"," + ids)
                    continue
                if node is not None:
                    done.append((*node, sha.hexdigest()))
                node, sha = key, hashlib.sha256(ids)
            yield pack(done)
        if node is not None:
            yield pack([(*node, sha.hexdigest())])

    def pack(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], names=["a", "b", "ends_sha256"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "conv_id").select(
        "node.a", "node.b", F.col("conv_id").cast("string").alias("conv_id"))
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", block: int = BLOCK) -> DataFrame:
    """One row for each different sequence of first turns, the root without turns included.

    Turns are compared by role and text; null ones count as empty. They are
    taken in the order of ``turn``, null first, equal ones in an order that
    their content sets. Rows without a conversation id are passed over.
    ``conversations`` may name conversations without turns by the column
    ``conv``; they belong to the root only. Without any conversation the
    result is empty.

    Columns: conv_id (the smallest member; with depth it names the node),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves
    (nodes without children in the subtree), saved_tokens (words that needn't
    be processed again if every node of the subtree is kept once) and
    ends_sha256 (of the comma-joined ids, ascending, of members that end here).
    """
    steps = numbered_turns(turns, conv, turn, role, text)
    blocks = written(steps.groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "node", "parent", "words"))).alias("steps")).select(
        "conv_id", F.col("steps")[0]["parent"].alias("start"), F.element_at("steps", -1)["node"].alias("end"),
        F.element_at("steps", -1)["depth"].alias("depth"), "steps"), "turn_blocks")

    ends = blocks.groupBy("conv_id").agg(F.max(F.struct("depth", "end")).alias("last")).select("conv_id", "last.end")
    if conversations is not None:
        named = conversations.where(F.col(conv).isNotNull()).select(F.col(conv).alias("conv_id")).distinct()
        ends = ends.join(named, "conv_id", "full")
    ends = ends.select("conv_id", F.coalesce("end", F.expr(ROOT)).alias("node"))

    root = ends.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.expr(ROOT).alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"),
        F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    nodes = per_node(blocks, n_convs=(F.lit(1).cast("long"), F.sum), conv_id=(F.col("conv_id"), F.min))
    nodes = nodes.unionByName(root)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").select(
        "*", F.coalesce("n_children", F.lit(0).cast("long")).alias("children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).drop("n_children"), "trie_nodes")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"),
                                         F.count_if(F.col("children") == 0).alias("leaves"))
    below = per_node(blocks.join(owned, "conv_id"), saved_below=(F.col("saved"), F.sum), leaves=(F.col("leaves"), F.sum))
    whole = owned.agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("leaves")).select(
        F.expr(ROOT).alias("node"), "saved_below", "leaves")
    below = below.select("node", "saved_below", "leaves").unionByName(whole)

    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    above = F.coalesce(F.sum("saved").over(path), F.lit(0))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.withColumn("above", above).join(below, "node").join(digests_of_ends(ends), "node", "left")
            .join(parents, "parent", "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"),
                F.col("leaves").alias("n_leaves"), (F.col("saved_below") - F.col("above")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
