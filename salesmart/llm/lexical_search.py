"""The best documents for many items at once, ranked by the terms they share.

Items of one block are evaluated together. Terms that the same items hold, and
runs of terms that several items hold, are found first; they form a graph in
which each shared set is the sum of two smaller ones. For every document the
partial score of a shared set is then computed once, and each item adds up the
few sets that it consists of.

Documents are read once per block of items, which keeps only their lengths and
the counts of the block's terms. Each task ranks its own documents, so only its
best ones for each item travel.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.tables import read_table
from salesmart.llm.words import numbered_words, slices, sums
from salesmart.session import written

ITEMS_PER_BLOCK = 2_000
BEST = 50
CELLS = 4 << 20
PARTS = 256
# What each byte of a text becomes: A-Z lower case, other ASCII than letters and digits a blank.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_text(texts: pa.Array) -> pa.Array:
    """The texts with their terms in lower case and blanks for all else; null ones are empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = data[int(offsets[0]):int(offsets[-1])].to_pybytes() if data else b""
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer((offsets - offsets[0]).astype(np.int32)),
                                                           pa.py_buffer(data.translate(FOLDED))])


def term_counts(docs: DataFrame, key: str, text: str, terms: list[str]) -> DataFrame:
    """(id, n, terms, counts) of every document with a term: how many it has, and which of ``terms`` how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.string())
        for batch in batches:
            for part in slices(batch, "text"):
                codes, starts, found = numbered_words(term_text(part["text"]))
                real = np.array(pc.not_equal(found, ""), bool)[codes]
                n = sums(real.astype(np.int64), starts)
                at = pc.fill_null(pc.index_in(found, value_set=wanted), -1).to_numpy()[codes]
                doc = np.repeat(np.arange(len(n)), np.diff(starts))
                pairs, times = np.unique((doc * len(terms) + at)[at >= 0], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(len(n) + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(v, pa.int32())) for v in (pairs % max(1, len(terms)), times)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(n), *lists], names=["id", "n", "terms", "counts"]).filter(
                    pa.array(n > 0))

    schema = T.StructType([T.StructField("id", docs.schema[key].dataType), T.StructField("n", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType()))])
    return docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(count, schema)


def sharing_graph(items: list[set[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """(sets of terms that items share, each as two smaller ones; the sets that each item consists of).

    Sets below ``n_terms`` are single terms, the others stand in the first
    list in order. Terms are laid out so that those of the same items are
    neighbours; neighbours that occur in several items are joined until none do.
    """
    holders: dict[int, list[int]] = {}
    for i, terms in enumerate(items):
        for t in terms:
            holders.setdefault(t, []).append(i)
    place = {t: i for i, t in enumerate(sorted(holders, key=lambda t: (-len(holders[t]), holders[t], t)))}
    parts = [sorted(terms, key=place.__getitem__) for terms in items]
    shared: list[tuple[int, int]] = []
    while True:
        times = Counter(pair for row in parts for pair in zip(row, row[1:]))
        if not times or max(times.values()) < 2:
            return shared, parts
        number: dict[tuple[int, int], int] = {}
        for i, row in enumerate(parts):
            new, at = [], 0
            while at < len(row):
                pair, after = tuple(row[at:at + 2]), tuple(row[at + 1:at + 3])
                if times.get(pair, 0) >= max(2, times.get(after, 0)):
                    if pair not in number:
                        number[pair] = n_terms + len(shared)
                        shared.append(pair)
                    new.append(number[pair])
                    at += 2
                else:
                    new.append(row[at])
                    at += 1
            parts[i] = new


def item_scores(doc: np.ndarray, term: np.ndarray, score: np.ndarray, n_docs: int, n_terms: int,
                shared: list[tuple[int, int]], parts: list[list[int]]) -> np.ndarray:
    """The score of every item (row) for every document, from those of single terms in documents."""
    partial = np.zeros((n_terms + len(shared), n_docs), np.int64)
    partial[term, doc] = score
    for i, (a, b) in enumerate(shared, n_terms):
        np.add(partial[a], partial[b], out=partial[i])
    return np.array([partial[p].sum(axis=0) for p in parts]).reshape(len(parts), n_docs)


def search_block(docs: DataFrame, items: pa.Table, item_type: T.DataType, key: str, text: str, best: int) -> DataFrame:
    """(item_id, doc_id, score) of each task's ``best`` documents for each of the ``items`` (columns item and text)."""
    texts: dict = {}
    for item, words in zip(items["item"].to_pylist(), term_text(items["text"].combine_chunks()).to_pylist()):
        texts.setdefault(item, set()).update(words.encode().split())
    terms = sorted(set().union(*texts.values()))
    number = {t: i for i, t in enumerate(terms)}
    shared, parts = sharing_graph([{number[t] for t in words} for words in texts.values()], len(terms))
    names = pa.array(list(texts), items.schema.field("item").type)

    counts = written(term_counts(docs, key, text, [t.decode() for t in terms]), "term_counts")
    n_docs, length = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One number for each of the block's terms.
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(terms))], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, least = [], np.ones(len(parts), np.int64)

        def best_found() -> pa.Table:
            """The best of what was found; ``least`` rises to what a document needs to be among them."""
            all_found = pa.concat_tables(found)
            order = pc.sort_indices(all_found, sort_keys=[("item", "ascending"), ("score", "descending"), ("id", "ascending")])
            ranked = all_found.take(order)
            item = ranked["item"].to_numpy()
            place = np.arange(len(item)) - np.searchsorted(item, item)
            last = place == best - 1
            least[item[last]] = ranked["score"].to_numpy()[last]
            return ranked.filter(pa.array(place < best))

        rows = max(16, CELLS // (len(terms) + len(shared) + len(parts) + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                times = pc.list_value_length(part["terms"]).to_numpy()
                doc = np.repeat(np.arange(len(times)), times)
                term, tf = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                m = 50 + 50 * part["n"].to_numpy() * n_docs // length
                score = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc]))
                scores = item_scores(doc, term, score, len(times), len(terms), shared, parts)
                item, at = np.nonzero(scores >= least[:, None])
                found.append(pa.table({"item": item, "id": part["id"].take(pa.array(at)), "score": scores[item, at]}))
                if sum(map(len, found)) > 4 * best * len(parts):
                    found[:] = [best_found()]
        if found:
            for batch in best_found().to_batches():
                yield pa.RecordBatch.from_arrays([names.take(batch["item"]), batch["id"], batch["score"]],
                                                 names=["item_id", "doc_id", "score"])

    schema = T.StructType([T.StructField("item_id", item_type), T.StructField("doc_id", docs.schema[key].dataType),
                           T.StructField("score", T.LongType())])
    return counts.mapInArrow(rank, schema)


def ranked_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                     item_text: str = "text", best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item its ``best`` documents with a score above 0.

    Terms are runs of letters and digits, where all characters beyond ASCII
    count as letters and only A-Z are lower-cased. A rare term weighs more,
    repeats in a document add less each time, and long documents need more of
    them. Equal scores rank by ascending id, null ids last; repeated rows of
    ``docs`` rank one after the other. Items with the same id, null ones too,
    are one item with the terms of all. Null and empty texts have no terms,
    so they neither find nor are found.
    """
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    blocks = -(-asked.count() // ITEMS_PER_BLOCK)
    found = [search_block(docs, asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b).toArrow(),
                          asked.schema["item"].dataType, key, text, best) for b in range(max(1, blocks))]
    ranked = reduce(DataFrame.unionByName, found).withColumn("part", F.spark_partition_id() % PARTS)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Two steps, so that one task never gets the best rows of all others.
    for groups in (["item_id", "part"], ["item_id"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(
            F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_of_items(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every item of the table ``benchmark``."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
