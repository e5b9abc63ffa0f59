"""Removing passages that stand in several documents, by runs of sentences.

A text is cut into sentences, and these at their commas, so that a passage
that begins within a long sentence is soon cut alike in all documents. What
still has more than ``LONGEST`` words is cut after those whose hash is the
least among ``LONGEST`` neighbours, so that the cuts, too, depend on the words
nearby and not on where the text began. All these count as sentences here. From each starts a span: the fewest sentences,
two at least, that hold ``SPAN_WORDS`` words. The spans of all documents
are compared by hash. The first occurrence of a repeated span stays, that in
the document with the smallest id, and the sentences that any other
occurrence covers go.

In scripts that put no blanks between words each character is cut and compared
as a word is, and ``WORD_CHARACTERS`` of them count as one in a span's length.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, row_keys
from salesmart.session import written

SPAN_WORDS = 30
LONGEST = 16
WORD_CHARACTERS = 2
# Marks that end a sentence or clause also without a blank after them: Chinese, Japanese, Indic and Arabic ones.
MARKS = "。！？，、；：｡､।॥؟،؛۔"
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese letters.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# Signs that belong to the letter before them.
SIGNS = "".join(chr(c) for c in [*range(0x0E00, 0x1800), 0x3099, 0x309A] if unicodedata.category(chr(c))[0] == "M")
CHARACTER = re.compile(f"[{UNSPACED}][{SIGNS}]*")
# Words that end neither a sentence, a clause nor a line, then one more word and the blanks after it.
CLAUSE = re.compile(rf"\s*(?:[^\s{MARKS}]*[^\s.!?,;:{MARKS}][^\S\n]+)*(?:[^\s{MARKS}]*[{MARKS}]+|[^\s{MARKS}]+)\s*")
# The same for texts without such marks, which is several times faster.
PLAIN_CLAUSE = re.compile(r"\s*(?:\S*[^\s.!?,;:][^\S\n]+)*\S+\s*")
WORD = re.compile(rf"\s*(?:[{UNSPACED}][{SIGNS}]*|[^\s{UNSPACED}]+)\s*")
# An odd number, so that its powers have inverses among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)
LAST_ID = 2 ** 63 - 1


def pieces(clause: str) -> list[str]:
    """The clause cut into at most ``LONGEST`` words each, at places that the words around them settle."""
    words = WORD.findall(clause)
    if len(words) <= LONGEST:
        return [clause]
    hashes = np.array([xxhash.xxh64_intdigest(w.strip()) for w in words], np.uint64)
    # Of each word with the two before it, since single words recur too often.
    hashes[1:] += hashes[:-1] * np.uint64(BASE)
    hashes[1:] += hashes[:-1] * np.uint64(INVERSE)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, LONGEST)
    least = np.unique(np.arange(LONGEST, len(words) + 1) - windows[:, ::-1].argmin(axis=1))
    cuts, last = [0], None
    for cut, following, own in zip(least.tolist(), [*least[1:].tolist(), len(words)], hashes[least - 1].tolist()):
        # In words that recur over and over, pieces as long as may be are alike wherever they begin.
        if own != last or following - cuts[-1] > LONGEST:
            cuts.append(cut)
            last = own
    return ["".join(words[a:b]) for a, b in zip(cuts, [*cuts[1:], len(words)]) if a < b]


def has_unspaced(text: str) -> bool:
    return not text.isascii() and CHARACTER.search(text) is not None


def sentences(text: str | None) -> list[str]:
    """The text cut into sentences with the blanks after them; joined they give the text again."""
    text = text or ""
    unspaced = has_unspaced(text)
    out = []
    marked = not text.isascii() and any(m in text for m in MARKS)
    for clause in (CLAUSE if marked else PLAIN_CLAUSE).findall(text):
        if unspaced or len(clause) > 2 * LONGEST and len(clause.split()) > LONGEST:
            out += pieces(clause)
        else:
            out.append(clause)
    return out or ([text] if text else [])


def lengths(parts: list[str]) -> list[float]:
    """The number of words in each part."""
    return [len(CHARACTER.sub(" ", p).split()) + len(CHARACTER.findall(p)) / WORD_CHARACTERS for p in parts]


def spans(text: str | None, span_words: int = SPAN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the span that starts at each sentence, as far as the text has enough words.

    (its hash, its number of sentences, whether it stands earlier in the same text)
    """
    parts = sentences(text)
    words = [s.split() for s in parts]
    n = len(words)
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool)
    until = np.concatenate([[0], np.cumsum(lengths(parts) if has_unspaced(text) else [len(w) for w in words])])
    ends = np.maximum(np.searchsorted(until, until[:-1] + span_words), np.arange(n) + 2)
    ends = ends[ends <= n]
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(w)) for w in words], np.uint64)
    # A span's hash is the sum of hash times BASE to the power of its place, taken from running sums.
    powers, back = np.full(n, BASE, np.uint64), np.full(n, INVERSE, np.uint64)
    powers[0] = back[0] = 1
    powers, back = np.cumprod(powers), np.cumprod(back)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    starts = np.arange(len(ends))
    found = ((running[ends] - running[starts]) * back[starts]).view(np.int64)
    again = np.ones(len(found), bool)
    again[np.unique(found, return_index=True)[1]] = False
    return found, (ends - starts).astype(np.int32), again


def repeated_spans(docs: DataFrame, key: str, text: str, span_words: int) -> DataFrame:
    """(key_a, key_b, spans of (start, size, first_id)): the sentences of each row that an earlier row has."""
    @F.pandas_udf("hashes array<long>, sizes array<int>, again array<boolean>")
    def spanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([spans(t, span_words) for t in texts], columns=["hashes", "sizes", "again"])

    id_or_last = F.coalesce(F.col(key).cast("long"), F.lit(LAST_ID))
    rows = written(docs.select(*row_keys(F.col(key), F.col(text)), id_or_last.alias("id"),
                               spanned(F.col(text)).alias("s")).select("key_a", "key_b", "id", "s.*"), "spans")
    each = rows.select("key_a", "key_b", "id", F.posexplode(F.arrays_zip("hashes", "sizes", "again")).alias("start", "span"))
    each = each.withColumn("hash", F.col("span.hashes"))
    counted = each.groupBy("hash").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    # A span in very many documents meets one row here. As these rows are read anew, Spark can split the other side.
    firsts = written(counted.where("n > 1").drop("n"), "repeated_spans")
    later = each.join(firsts, "hash").where("id != first_id OR span.again")
    return later.groupBy("key_a", "key_b").agg(
        F.collect_set(F.struct("start", F.col("span.sizes").alias("size"), "first_id")).alias("found"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   span_words: int = SPAN_WORDS) -> DataFrame:
    """Per row: the id, the text without repeated passages, n_sentences, n_removed and repeats_of.

    ``repeats_of`` lists the ids of the documents that keep the passages (a
    null id counts as the largest and is listed as null). Ids are whole
    numbers. Rows that share an id are one document: what they share stays in
    each. A null text stays null.
    """
    found = repeated_spans(docs, key, text, span_words)
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"),
                       *row_keys(F.col(key), F.col(text)))
    rows = rows.join(found, ["key_a", "key_b"], "left")

    @F.pandas_udf("text string, n_sentences int, n_removed int")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        out = []
        for whole, start, size in zip(texts, starts, sizes):
            parts = sentences(whole)
            if start is None or whole is None:
                out.append((whole, len(parts), 0))
                continue
            gone = np.zeros(len(parts) + 1, np.int64)
            np.add.at(gone, start, 1)
            np.add.at(gone, np.asarray(start) + np.asarray(size), -1)
            stays = np.cumsum(gone)[:-1] == 0
            out.append(("".join(p for p, s in zip(parts, stays) if s), len(parts), int((~stays).sum())))
        return pd.DataFrame(out, columns=["text", "n_sentences", "n_removed"])

    ids = F.array_sort(F.array_distinct(F.transform("found.first_id", lambda x: F.when(x != LAST_ID, x))))
    return rows.select(
        F.col("id").alias(key), cut("text", F.col("found.start"), F.col("found.size")).alias("cut"),
        F.coalesce(ids, F.array().cast("array<long>")).alias("repeats_of")).select(key, "cut.*", "repeats_of")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeats(read_table(spark, folder, "documents"))
