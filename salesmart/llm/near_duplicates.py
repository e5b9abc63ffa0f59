"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint has 64 bits; texts are linked when theirs differ in few. Cut into
more blocks than bits may differ, two such fingerprints agree in the blocks
that are left over. So the different fingerprints are grouped by every choice
of that many blocks, and only those in a group need to be compared. With more
fingerprints the blocks get smaller and more of them must agree, which keeps the
groups small however large the corpus is.

In a group a vantage-point tree parts fingerprints by their distance from a
point. By the triangle inequality only those near a boundary can have partners
on its other side; they are looked up on both, and all other branches are pruned.

A group doesn't return pairs but a link from each fingerprint to the smallest
that it is connected with there, so a large group of similar texts costs no
more than its size. The links of all groups are then joined to components.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.components import components
from salesmart.llm.tables import keep_rows, read_table, row_keys
from salesmart.session import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
GROUP_SIZE = 1_000
LARGEST_GROUP = 1_000_000
TASK_SIZE = 1_000_000
LEAF = 128


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, as an unsigned number; 0 without words.

    Letters A-Z are lower-cased. Each bit is 1 if it is set in over half of
    the hashes of the runs of ``shingle`` words, repeats included.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 65536):
        part = hashes[i:i + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint as a signed number, key_a, key_b) of every row."""
    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(key).alias("id"), of_text(F.col(text)).alias("fingerprint"),
                       *row_keys(F.col(key), F.col(text)))


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


class Forest:
    """Which of n items are connected, where many links are added at a time."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def roots(self, items: np.ndarray) -> np.ndarray:
        at = self.up[items]
        while not np.array_equal(higher := self.up[at], at):
            at = higher
        self.up[items] = at
        return at

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            self.up[np.maximum(a, b)] = np.minimum(a, b)


def link_near(prints: np.ndarray, n_home: int, reach: int = MAX_DISTANCE) -> np.ndarray:
    """For each fingerprint, the index of the first that it is connected with.

    The first ``n_home`` are searched; all are looked for among them. Of two
    fingerprints within ``reach`` at least one must be a home one to count.
    """
    forest, luck = Forest(len(prints)), np.random.default_rng(0)

    def compare(home: np.ndarray, seekers: np.ndarray) -> None:
        step = max(1, (1 << 20) // len(home))
        for i in range(0, len(seekers), step):
            some = seekers[i:i + step]
            a, b = np.nonzero(distance(prints[some][:, None], prints[home][None, :]) <= reach)
            forest.link(some[a], home[b])

    todo = [(np.arange(n_home), np.arange(len(prints)))] if n_home else []
    while todo:
        home, seekers = todo.pop()
        if not len(home) or not len(seekers):
            continue
        if len(home) <= LEAF or len(seekers) <= 8:
            compare(home, seekers)
            continue
        point = home[luck.integers(len(home))]
        d_home, d_seek = distance(prints[home], prints[point]), distance(prints[seekers], prints[point])
        # Whatever lies within reach of the point is connected through it and needs no further comparison.
        close, near = d_home <= reach, d_seek <= reach
        forest.link(home[close], np.full(close.sum(), point))
        forest.link(seekers[near], np.full(near.sum(), point))
        radius = int(np.median(d_home[~close])) if not close.all() else reach
        inner, outer = ~close & (d_home <= radius), d_home > max(radius, reach)
        for part, seek in ((home[close], seekers[~near & (d_seek <= 2 * reach)]),
                           (home[inner], seekers[d_seek <= radius + reach]),
                           (home[outer], seekers[d_seek > radius - reach])):
            if len(part) * len(seek) > 0.95 * len(home) * len(seekers):
                compare(part, seek)  # the point parts too little here
            else:
                todo.append((part, seek))
    return forest.roots(np.arange(len(prints)))


def block_masks(count: int, reach: int, bits: int = 64) -> list[int]:
    """The bits by which to group ``count`` fingerprints so that any two within ``reach`` agree in one mask's."""
    blocks = reach + 1
    while count >> (bits * (blocks - reach) // blocks) > GROUP_SIZE and blocks < bits:
        blocks += 1
    cuts = [bits * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - reach)]


def link_groups(prints: np.ndarray, groups: np.ndarray, reach: int = MAX_DISTANCE) -> np.ndarray:
    """For each fingerprint, the index of one that it is connected with in its group; ``groups`` must be in order."""
    forest = Forest(len(prints))
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    small = np.repeat(sizes <= LEAF, sizes)
    for step in range(1, min(LEAF, len(prints))):
        a = np.flatnonzero(small[step:] & (groups[step:] == groups[:-step]))
        if not len(a):
            break
        a = a[distance(prints[a], prints[a + step]) <= reach]
        forest.link(a, a + step)
    for start, size in zip(starts[sizes > LEAF], sizes[sizes > LEAF]):
        own = np.arange(start, start + size)
        forest.link(own, start + link_near(prints[own], size, reach))
    return forest.roots(np.arange(len(prints)))


def grouped(prints: DataFrame, masks: list[int], *by: str) -> DataFrame:
    """(fingerprint, group): every fingerprint once for each mask; ``by`` names columns that part groups further."""
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(*by, F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    return prints.select("fingerprint", F.explode(keys).alias("group"))


def links(prints: DataFrame, reach: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect the different fingerprints in column ``fingerprint`` as all near pairs do."""
    count = prints.count()
    masks = block_masks(count, reach)
    dealt = grouped(prints, masks)
    # A group is this large only if its fingerprints have far more in common; it is grouped once more by finer blocks.
    large = written(dealt.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGEST_GROUP), "large_groups")
    if not large.isEmpty():
        finer = grouped(dealt.join(large, "group", "left_semi"), block_masks(count << 24, reach), "group")
        dealt = dealt.join(large, "group", "left_anti").unionByName(finer)

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("group")
        own = rows["fingerprint"].to_numpy()
        first = link_groups(own.view(np.uint64), rows["group"].to_numpy(), reach)
        linked = first != np.arange(len(first))
        return pa.table({"a": own[linked], "b": own[first[linked]]})

    tasks = -(-count * len(masks) // TASK_SIZE) + 15
    return dealt.groupBy(F.pmod("group", F.lit(tasks)).alias("task")).applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    reach: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``docs``: its fingerprint, and the smallest id of those it is connected with.

    Rows are linked when their fingerprints differ in ``reach`` bits at most,
    and connected through any number of links. Texts without words, null ones
    too, have the fingerprint zero and are linked like others. Null ids are
    passed over for component_id, which is null if its component has no other.

    Columns: the id, fingerprint (16 lowercase hex digits), component_id, root
    (the component's smallest fingerprint as a signed number: unlike an id it
    can't stand for two components), and key_a and key_b, which name the row
    for ``keep_rows``.
    """
    prints = written(fingerprints(docs, key, text, shingle), "fingerprints")
    different = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "different_fingerprints")
    roots = components(links(different, reach))
    rooted = different.join(roots, different["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id", "root", "key_a", "key_b")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                         reach: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` from each component, that with the smallest id, with all its columns."""
    found = near_duplicates(docs, key, text, shingle, reach)
    order = F.struct(F.col(key).isNull(), key, "key_a", "key_b")
    first = found.groupBy("root").agg(F.min(order).alias("row"))
    return keep_rows(docs, first.select("row.key_a", "row.key_b"), key, text)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and component."""
    return near_duplicates(read_table(spark, folder, "documents"))
