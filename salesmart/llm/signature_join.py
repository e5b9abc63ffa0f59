"""Near duplicates by word shingles, found by joining MinHash signatures coordinate by coordinate.

A text's signature has ``COORDINATES`` numbers; two texts agree in each with the
probability that their shingle sets' similarity gives. Texts as similar as asked
for therefore agree in at least ``fewest_matches`` coordinates, but for one pair
in a billion. To find such pairs, every text is posted under coordinate and value:

* Only values that several texts have count. A text orders its own from the
  rarest, and is posted under the first few only: so many that two texts with
  enough matches must meet. A value that very many texts have is skipped by
  texts with enough others.
* Where texts meet, their matches are counted over all coordinates.
* Texts that still meet in more than ``MOST_POSTED`` are nearly equal throughout;
  they are put together without counting, which costs one row each.

Texts put together form families. Links are confirmed within a family on the
full sets of shingles. Neither step returns pairs, but one link from each text to
the first that it is connected with.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.components import components
from salesmart.llm.tables import read_table, row_keys
from salesmart.llm.words import numbered_words, slices
from salesmart.session import written

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
COORDINATES = 64
MISSED = 1e-9
MOST_POSTED = 10_000
BLOCK_SHINGLES = 4_000_000

_LUCK = np.random.default_rng(64)
_MASKS, _FACTORS = _LUCK.integers(0, 1 << 64, (2, COORDINATES, 1), np.uint64)
_FACTORS |= np.uint64(1)


def fewest_matches(percent: int) -> int:
    """The number of matching coordinates that texts of this similarity reach, but for a share of ``MISSED``."""
    p, below = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        below += math.comb(COORDINATES, matches) * p ** matches * (1 - p) ** (COORDINATES - matches)
        if below > MISSED:
            return max(1, matches)
    return COORDINATES


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The different shingles of each text as ordered 64-bit hashes; A-Z count as lower case.

    A text with fewer words has one shingle of them all, one without words none.
    """
    codes, starts, found = numbered_words(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    real = np.array(pc.not_equal(found, ""), bool)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in found.to_pylist()), np.uint64, len(found))
    with np.errstate(over="ignore"):
        for a, b in pairwise(starts.tolist()):
            words = codes[a:b]
            words = hashes[words[real[words]]]
            size = min(shingle, len(words))
            runs = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
            for i in range(size):
                runs = (runs ^ words[i:len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
                runs ^= runs >> np.uint64(32)
            yield np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate the least value of its hash function over the shingles."""
    least = np.full(COORDINATES, (1 << 64) - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[i:i + 4096] ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(id, key_a, key_b, n_shingles, set_a, set_b, signature) of every row; the last three are null without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, digests, signed = [], [], []
                for shingles in shingle_sets(part["text"], shingle):
                    sizes.append(len(shingles))
                    digests.append(xxhash.xxh128_digest(shingles.tobytes()))
                    signed.append(signature(shingles))
                none = np.array(sizes) == 0
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                offsets = pa.array(np.arange(len(sizes) + 1) * COORDINATES, pa.int32())
                columns = [pa.array(sizes, pa.int64()), *(pa.array(halves[:, i], mask=none) for i in (0, 1)),
                           pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(signed)))]
                yield pa.RecordBatch.from_arrays([part["id"], part["key_a"], part["key_b"], *columns], names=schema.names)

    schema = T.StructType([T.StructField("id", docs.schema[key].dataType), *(
        T.StructField(name, T.LongType()) for name in ("key_a", "key_b", "n_shingles", "set_a", "set_b")),
        T.StructField("signature", T.ArrayType(T.IntegerType()))])
    text_column = F.col(text).cast("string")
    return docs.select(F.col(key).alias("id"), *row_keys(F.col(key), text_column), text_column.alias("text")).mapInArrow(
        sign, schema)


def connected(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items the first that it is connected with; near(i, others) tells which are linked with i.

    Items already found are compared no more, so a dense group costs little more than its size.
    """
    first, left = np.arange(count), np.arange(count)
    while len(left):
        start, left = left[0], left[1:]
        todo = [start]
        while todo and len(left):
            linked = near(todo.pop(), left)
            first[left[linked]] = start
            todo += left[linked].tolist()
            left = left[~linked]
    return first


def star(nodes: np.ndarray, first: np.ndarray) -> pa.Table:
    """Links (a, b) from each node to the first that it is connected with."""
    linked = first != np.arange(len(first))
    return pa.table({"a": pa.array(nodes[linked], pa.int64()), "b": pa.array(nodes[first[linked]], pa.int64())})


def candidate_links(texts: DataFrame, least: int) -> DataFrame:
    """Links (a, b) that connect all ``texts`` (node, signature) which agree in ``least`` coordinates or more."""
    values = texts.select("node", F.posexplode("signature").alias("coordinate", "value"))
    common = values.groupBy("coordinate", "value").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first")).where("n > 1")
    own = written(values.join(common, ["coordinate", "value"]).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "coordinate", "value", "first"))).alias("own")).where(F.size("own") >= least), "common_values")
    posted = own.select("node", F.explode(F.slice("own", F.lit(1), F.size("own") - (least - 1))).alias("at"))

    # Texts that are alike meet under many values: each different set of them is compared once.
    meetings = posted.where(F.col("at.n") <= MOST_POSTED).groupBy("at.coordinate", "at.value").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")).where(F.size("nodes") > 1).select("nodes").distinct()
    met = meetings.select(F.xxhash64("nodes").alias("meeting"), F.col("nodes")[0].alias("host"), F.explode("nodes").alias("node")).join(
        own.select("node", F.col("own.coordinate").alias("coordinates"), F.col("own.value").alias("values")), "node")

    def count_matches(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        # Values that no other text has stay different from all.
        held = np.repeat(-1 - np.arange(len(nodes))[:, None], COORDINATES, axis=1)
        row = np.repeat(np.arange(len(nodes)), pc.list_value_length(group["coordinates"]).to_numpy())
        held[row, pc.list_flatten(group["coordinates"]).to_numpy()] = (
            pc.list_flatten(group["values"]).to_numpy().astype(np.int64) + (1 << 31))
        return star(nodes, connected(len(nodes), lambda i, left: (held[left] == held[i]).sum(axis=1) >= least))

    counted = met.groupBy("meeting", "host").applyInArrow(count_matches, "a long, b long")
    return counted.unionByName(posted.where(F.col("at.n") > MOST_POSTED).select(
        F.col("node").alias("a"), F.col("at.first").alias("b")))


def confirmed_links(docs: DataFrame, members: DataFrame, key: str, text: str, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the ``members`` (node, family, key_a, key_b, n_shingles) of each family as all true links do.

    A family with many shingles is split into parts, and every two of them are compared in a task of their own.
    """
    parts = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part")))
    placed = members.join(parts, "family").withColumn("part", part).select(
        "node", "family", "key_a", "key_b", "part", F.explode(others).alias("other"))
    text_column = F.col(text).cast("string")
    texts = docs.select(*row_keys(F.col(key), text_column), text_column.alias("text")).join(placed, ["key_a", "key_b"])

    def compare(group: pa.Table) -> pa.Table:
        nodes, rows = np.unique(group["node"].to_numpy(), return_index=True)
        sets = list(shingle_sets(group["text"].combine_chunks().take(pa.array(rows)), shingle))
        sizes = np.array([len(s) for s in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        marks = np.zeros(len(flat), bool)
        kept = [np.arange(len(nodes)), flat, cuts[:-1]]

        def near(i: int, left: np.ndarray) -> np.ndarray:
            if 2 * len(left) < len(kept[0]):
                starts = np.cumsum(sizes[left]) - sizes[left]
                kept[:] = [left, np.concatenate([flat[cuts[j]:cuts[j + 1]] for j in left]), starts]
            own = flat[cuts[i]:cuts[i + 1]]
            marks[own] = True
            common = np.add.reduceat(marks[kept[1]], kept[2], dtype=np.int64)[np.searchsorted(kept[0], left)]
            marks[own] = False
            return 100 * common >= percent * (sizes[i] + sizes[left] - common)

        return star(nodes, connected(len(nodes), near))

    return texts.groupBy("family", F.least("part", "other"), F.greatest("part", "other")).applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                      percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per row of ``docs``: its number of different shingles and the smallest id of those it is connected with.

    Rows are linked when their sets of ``shingle`` words have at least
    ``percent`` hundredths of their union in common, and connected through any
    number of links. Texts without words, null ones too, are linked with
    nothing. Null ids are passed over for component_id, which is null if no
    other is there. An empty table gives an empty result.

    Columns: the id, n_shingles, component_id, and kept, true where the id is
    the component's; rows repeated with their id are all kept.
    """
    signed = written(signatures(docs, key, text, shingle), "signatures")
    texts = signed.where("set_a is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("first_id"), F.min(F.struct("key_a", "key_b")).alias("row"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"))
    texts = written(texts.withColumn("node", F.monotonically_increasing_id()), "different_sets")

    families = components(candidate_links(texts.select("node", "signature"), fewest_matches(percent)))
    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    members = texts.join(families, "node").select("node", F.col("root").alias("family"), "row.key_a", "row.key_b", "n_shingles")
    roots = components(confirmed_links(docs, members, key, text, shingle, percent))

    rooted = texts.join(roots, "node", "left").select("set_a", "set_b", "first_id", F.coalesce("root", "node").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").drop("root", "first_id")
    found = signed.join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("set_a").isNull(), F.col("id")).otherwise(
            F.col("component_id")).alias("component_id"))
    return found.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def document_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component by runs of three words and a similarity of 85%."""
    return similar_documents(read_table(spark, folder, "documents"), shingle=3, percent=85)
