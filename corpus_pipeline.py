"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps, with their columns; the last returns token sequences, which it writes
by length. Stages are written to the shared folder in between, so a lost
executor or a failed stage costs no more than that stage.

Null and empty texts pass the filters as any text of their score does; of
equal or nearly equal texts the copy that the stage prefers stays, so ties
never keep two. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.exact_duplicates import drop_exact_duplicates
from salesmart.llm.mixing import draw
from salesmart.llm.near_duplicates import drop_near_duplicates
from salesmart.llm.packing import pack_in_buckets
from salesmart.llm.quality_classifier import KEEP_FROM, learn_from_labels, quality_score
from salesmart.llm.tables import read_table, tokenizer_file
from salesmart.session import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; it learns from the labelled documents of ``sf_dir``."""
    return docs.where(quality_score(learn_from_labels(spark, sf_dir), F.col("text")) >= KEEP_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same text."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that no source, language or topic dominates."""
    return draw(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token sequences of all documents, written to a bucket for each length."""
    return pack_in_buckets(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, last) = STAGES
    for name, stage in filters:
        docs = written(stage(spark, docs, sf_dir), name)
    return last(spark, docs, sf_dir)
