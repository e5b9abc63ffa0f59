"""Packing tokenised documents into sequences that never cross documents.

A document of n tokens is cut into pieces whose lengths are powers of two:
first as many whole windows as fit, then the binary digits of the rest, the
largest first. Every piece is a sequence of its own, and sequences of equal
length are written to a bucket of their own, from which training batches of
one shape are read. So nothing is padded, no token is dropped, and attention
never sees two documents at once.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, tokenizer_file
from salesmart.llm.words import WordMemory, numbered_words, slices
from salesmart.session import work_folder

WINDOW = 4096
END_OF_TEXT = 2


class WordTokens:
    """Token ids of texts, for a tokenizer that splits at blanks and ignores letter case.

    Each different word is tokenised once in a batch and remembered. A full
    stop or comma after a letter is split off first: the tokenizer parts them
    too, and then fewer words differ. Texts with combining marks or the start
    of a special token are tokenised whole, since there letter case and
    neighbours can matter.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memory = WordMemory(self._encode, pa.binary())

    def _encode(self, texts: pa.Array) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return pa.array([np.array(x.ids, "<u4").tobytes() for x in found], pa.binary())

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers; none for a null text."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        whole = pc.match_substring_regex(texts, r"\pM|<\|")
        plain = pc.ascii_lower(pc.if_else(whole, "", texts))
        plain = pc.replace_substring_regex(plain, r"([a-z\x{E0}-\x{F6}\x{F8}-\x{FF}])([.,]+)", r"\1 \2")
        index, starts, words = numbered_words(plain)
        ids = self.memory(words).take(pa.array(index))
        ends = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset: ids.offset + len(ids) + 1] if len(ids) else [0]
        data = memoryview(ids.buffers()[2] or b"") if len(ids) else memoryview(b"")
        for i, is_whole in enumerate(whole.to_pylist()):
            if is_whole:
                yield self._encode(texts.slice(i, 1))[0].as_py()
            else:
                yield bytes(data[ends[starts[i]]:ends[starts[i + 1]]])


@functools.lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer for each worker process, kept from task to task."""
    return WordTokens(path)


def piece_lengths(n: int, window: int = WINDOW) -> list[int]:
    """Powers of two that add up to ``n``, none above ``window``, the largest first."""
    rest = n % window
    return [window] * (n // window) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = WINDOW,
         end_id: int = END_OF_TEXT, with_ids: bool = True) -> DataFrame:
    """The pieces of every document, each a full sequence of a power of two tokens.

    ``tokenizer`` is the path of a tokenizers file, readable on every machine;
    the tokenizer must split at blanks and ignore letter case. ``window`` is a
    power of two. ``end_id`` follows each document, so an empty or null text
    is one piece of one token. Repeated rows are packed as often as they occur.

    Columns: the id, start (tokens of the document before the piece), length,
    ids_crc32, doc_tokens, sequence_id (unique), offset (0: one piece fills
    its sequence) and, unless ``with_ids`` is false, ids.
    """
    if window & (window - 1) or window < 1:
        raise ValueError("window must be a power of two")
    end = np.array([end_id], "<u4").tobytes()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    source = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            row, start, length, crc, total, held = [], [], [], [], [], []
            for i, ids in enumerate(tokens(batch["text"])):
                ids += end
                n, at = len(ids) // 4, 0
                for size in piece_lengths(n, window):
                    piece = ids[4 * at:4 * (at + size)]
                    row.append(i), start.append(at), length.append(size), crc.append(zlib.crc32(piece)), total.append(n)
                    at += size
                if with_ids:
                    held.append(ids)
            columns = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            if with_ids:
                values = pa.array(np.frombuffer(b"".join(held), "<i4"), pa.int32())
                cuts = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(cuts), values))
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row, pa.int64())), *columns], names=names)

    columns = "start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    out = source.mapInArrow(pieces, f"id {id_type}, {columns}")
    return out.select(F.col("id").alias(key), "start", "length", "ids_crc32", "doc_tokens",
                      F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                      *["ids"] * with_ids)


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to ``path``, a folder for each length, and read them back.

    A reader that asks for one length opens the files of that bucket alone.
    Spark splits large buckets, such as that of whole windows, over several
    tasks and lets small ones share a task.
    """
    sequences.hint("rebalance", F.col("length")).write.partitionBy("length").parquet(path)
    read = sequences.sparkSession.read.schema(sequences.schema).parquet(path)
    return read.select(*sequences.columns)


def pack_in_buckets(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """The pieces of every document (see ``pack``), read from a new table in the shared folder with a bucket for each length."""
    return write_buckets(pack(docs, tokenizer, **options), work_folder(docs.sparkSession, "sequences", fresh=True))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences."""
    return pack_in_buckets(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)
