"""Exact duplicates found by comparing lists of chunk identifiers.

Texts are compared without blanks. Each is cut into chunks at places that its
own content sets: the first sentence end after ``SMALLEST`` characters, or
``LARGEST`` characters. A chunk's identifier is a 64-bit hash, and a text's
recipe is the ordered list of its identifiers, some thirtieth of its size.
Long texts therefore don't move when documents are compared: recipes do.

The identifiers are verified once over the corpus: chunks are gathered by
identifier and content, each distinct chunk travelling once from a task, and
an identifier that stands for two contents is reported. Only documents with
such an identifier are told apart by a digest of their whole text too, so the
result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import keep_rows, read_table, row_keys, without_blanks
from salesmart.session import written

SMALLEST, LARGEST = 256, 2048


def hashed(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def chunks(text: Column) -> Column:
    """The text cut at sentence ends; joined, the pieces give the text again."""
    cut = f"(?s).{{{SMALLEST},{LARGEST - 1}}}?[.!?。！？]|.{{1,{LARGEST}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def ambiguous_identifiers(texts: DataFrame, identify: Callable[[Column], Column]) -> DataFrame:
    """Identifiers that stand for more than one chunk content (column ``chunk_id``)."""
    pieces = texts.select(F.explode(chunks(F.col("plain"))).alias("chunk"))
    contents = pieces.select(identify(F.col("chunk")).alias("chunk_id"), "chunk").distinct()
    return contents.groupBy("chunk_id").count().where("count > 1").select("chunk_id")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     identify: Callable[[Column], Column] = hashed) -> DataFrame:
    """Per row of ``docs``: the row of its group that stays, and the group's size.

    Texts are equal when they are identical without blanks; a null text is an
    empty one, and all empty texts are equal. The text with the most code
    points stays, then the smallest id (null ids last); of fully repeated rows
    exactly one stays. An empty table gives an empty result.

    Columns: the id, keep_id, group_size, kept, text_sha256 (of the text
    without blanks), and key_a and key_b, which name the row for ``keep_rows``.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("original"),
                        without_blanks(F.col(text)).alias("plain"))
    recipes = written(texts.select(
        F.monotonically_increasing_id().alias("row"), "id",
        F.length(F.coalesce("original", F.lit(""))).alias("n_points"),
        F.sha2(F.col("plain").cast("binary"), 256).alias("text_sha256"),
        F.transform(chunks(F.col("plain")), identify).alias("recipe"),
        *row_keys(F.col("id"), F.col("original"))), "recipes")

    ambiguous = written(ambiguous_identifiers(texts, identify), "ambiguous_chunks")
    if ambiguous.isEmpty():
        recipes = recipes.withColumn("digest", F.lit(""))
    else:
        unsure = (recipes.select("row", F.explode("recipe").alias("chunk_id"))
                  .join(ambiguous, "chunk_id", "left_semi").select("row").distinct()
                  .withColumn("unsure", F.lit(True)))
        recipes = recipes.join(unsure, "row", "left").withColumn(
            "digest", F.when(F.col("unsure"), F.col("text_sha256")).otherwise("")).drop("unsure")

    # Of a group only one row travels from each task, so a large group is no burden.
    order = F.struct((-F.col("n_points")).alias("n"), F.col("id").isNull().alias("no_id"), "id", "row")
    groups = recipes.groupBy("recipe", "digest").agg(
        F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    of_row = recipes.join(groups, ["recipe", "digest"], "left")
    alone = F.col("first").isNull()
    return of_row.select(
        F.col("id").alias(key),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"),
        "text_sha256", "key_a", "key_b")


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each different text, with all their columns."""
    return keep_rows(docs, exact_duplicates(docs, key, text).where("kept"), key, text)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))
