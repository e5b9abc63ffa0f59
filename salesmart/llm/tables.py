"""What the corpus operators share: reading, folds, tables kept between steps, keeping rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# The six characters that separate words: space, and tab to carriage return.
BLANKS = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str | Column, folds: int) -> Column:
    """A fold number from 0 that depends only on the key's text; null for a null key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def without_blanks(text: Column) -> Column:
    """The text without its blanks; a null text counts as empty."""
    out = F.coalesce(text.cast("string"), F.lit(""))
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def row_keys(key: Column, text: Column) -> list[Column]:
    """Two non-null numbers that tell rows apart by their id and whole text."""
    return [F.xxhash64(key, F.lit(0)).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b")]


def keep_rows(docs: DataFrame, kept: DataFrame, key: str, text: str) -> DataFrame:
    """One row of ``docs`` for each (key_a, key_b) in ``kept``, with all its columns."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       *row_keys(F.col(key), F.col(text)))
    rows = rows.join(kept.select("key_a", "key_b"), ["key_a", "key_b"], "left_semi")
    return rows.dropDuplicates(["key_a", "key_b"]).select("doc.*")
