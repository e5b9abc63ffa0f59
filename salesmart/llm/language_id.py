"""Language identification with a character model for each language.

Each language has an interpolated Kneser-Ney model of four characters over its
lower-cased words, letters only. Character runs are counted over all training
texts by Spark, and all probabilities come from all counts. The models lie in
arrays sorted by the run's 64-bit code, so a look-up is a binary search and the
arrays can be sent to every executor. Their size is bounded by a parameter, of
which every language has an equal part: if it has more runs, its rarest ones
leave their probability to the shorter contexts. A text gets the language whose model needs the
fewest nats for each of its characters. How sure that is, and from how many
nats on a text is like none of the languages, is calibrated on training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import fold, read_table
from salesmart.llm.words import numbered_words, slices, sums
from salesmart.session import written

ORDER = 4
MOST_RUNS = 1_000_000
CALIBRATION_TEXTS = 2_000
UNKNOWN = "und"
BATCH_BYTES = 8 << 20


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The lower-cased words of the texts, letters and the marks on them, as ``numbered_words`` gives them."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), ""))
    return numbered_words(pc.replace_substring_regex(texts, r"[^\pL\pM]+\pM*|^\pM+", " "))


def runs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(codes of the runs of ORDER characters ending at each character, each word's first run and the end).

    A code holds 16 bits for a character. A word begins after three blanks and
    ends with one. Characters beyond 16 bits are spread over the 2,048 codes that no character has.
    """
    data = np.frombuffer("".join(f"   {w} " for w in words.to_pylist()).encode("utf-32-le"), np.uint32)
    letters = np.where(data > 0xFFFF, 0xD800 + data % 2048, data).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = letters[3:] | letters[2:-1] << 16 | letters[1:-2] << 32 | letters[:-3] << 48 if len(data) else letters
    starts = np.concatenate([[0], np.cumsum(lengths + 4)])
    inside = np.ones(len(codes), bool)
    for k in range(1, 4):  # runs that cross into the next word
        inside[starts[1:-1] - k] = False
    return codes[inside], np.concatenate([[0], np.cumsum(lengths + 1)])


def count_runs(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, code, n): how often each run of characters stands in each language's texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", BATCH_BYTES)):
            for name in pc.unique(batch["lang"]).to_pylist():
                index, _, words = letter_words(batch["text"].filter(pc.equal(batch["lang"], name)))
                words = words.cast(pa.string())
                codes, starts = runs(words)
                weight = np.repeat(np.bincount(index, minlength=len(words)), np.diff(starts))
                empty = np.repeat(pc.utf8_length(words).to_numpy(zero_copy_only=False) == 0, np.diff(starts))
                found, at = np.unique(codes[~empty], return_inverse=True)
                n = np.bincount(at, weights=weight[~empty], minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                    names=["lang", "code", "n"])

    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    return (known.where("lang IS NOT NULL AND text IS NOT NULL").mapInArrow(count, "lang string, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


class Level(NamedTuple):
    """One context length: what a run adds to its probability, and what its context leaves to the shorter one."""

    runs: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def run_shares(counts: DataFrame, most_runs: int) -> DataFrame:
    """(lang, length, code, share) of the runs of ORDER characters in ``counts`` (lang, code, n) and of all shorter ones.

    ``share`` is what a run adds to the probability of its last character. A
    shorter run counts the different characters before it, not its uses. Of
    each language and length the most used runs are returned, ``most_runs`` at
    most; discounts and totals are those of all.
    """
    every, level = None, counts
    for length in range(ORDER, 0, -1):
        part = level.select("lang", F.lit(length).alias("length"), "code", "n")
        every = part if every is None else every.unionByName(part)
        level = level.groupBy("lang", F.col("code").bitwiseAND(F.lit((1 << 16 * (length - 1)) - 1)).alias("code")).agg(
            F.count(F.lit(1)).alias("n"))
    every, group = written(every, "character_runs"), ["lang", "length"]
    # How many runs have each count: few rows, whatever the number of runs.
    uses = every.groupBy(*group, "n").agg(F.count(F.lit(1)).alias("runs")).withColumn(
        "so_far", F.sum("runs").over(Window.partitionBy(*group).orderBy(F.desc("n"))))
    once, twice = (F.max(F.when(F.col("n") == i, F.col("runs"))) for i in (1, 2))
    limits = uses.groupBy(*group).agg(
        F.coalesce(once / (once + 2 * twice), F.lit(0.5)).alias("discount"),
        F.min(F.when(F.col("so_far") <= most_runs, F.col("n"))).alias("fewest"))
    total = F.sum("n").over(Window.partitionBy(*group, F.shiftrightunsigned("code", 16)))
    return every.withColumn("total", total).join(F.broadcast(limits), group).where("n >= fewest").select(
        *group, "code", (F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.col("total")).alias("share"))


def character_model(length: np.ndarray, codes: np.ndarray, share: np.ndarray) -> list[Level]:
    """One language's levels from the longest context to none; what a context's runs don't take is left to the shorter one."""
    levels = []
    for size in range(ORDER, 0, -1):
        own = length == size
        order = np.argsort(codes[own])
        found, part = codes[own][order], share[own][order]
        contexts, at = np.unique(found >> np.uint64(16), return_inverse=True)
        levels.append(Level(found, part, contexts, 1 - np.bincount(at, weights=part, minlength=len(contexts))))
    return levels


def log_probabilities(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """Log probability of each run's last character after the others."""
    total, weight = np.zeros(len(codes)), np.ones(len(codes))
    for length, level in zip(range(ORDER, 0, -1), levels):
        part = codes & np.uint64((1 << 16 * length) - 1) if length < 4 else codes
        total += weight * _found(level.runs, level.share, part, 0.0)
        weight *= _found(level.contexts, level.left, part >> np.uint64(16), 1.0)
    return np.log(total + weight / 65536)


class Model(NamedTuple):
    names: list[str]
    levels: list[list[Level]]
    sharpness: float = 10.0           # what a nat a character counts for the score
    usual: float = float("inf")       # nats a character that few training texts exceed

    def nats(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(nats a character of each text by each language, its number of characters with word ends)."""
        index, starts, words = letter_words(texts)
        words = words.cast(pa.string())
        codes, cuts = runs(words)
        different, at = np.unique(codes, return_inverse=True)
        scores = np.stack([log_probabilities(x, different) for x in self.levels], axis=1)
        of_word, size = sums(scores[at], cuts), np.diff(cuts)
        blank = pc.utf8_length(words).to_numpy(zero_copy_only=False) == 0
        of_word[blank], size[blank] = 0, 0
        n = sums(size[index], starts)
        return -sums(of_word[index], starts) / np.maximum(n, 1)[:, None], n

    def predict(self, texts: pa.Array) -> pd.DataFrame:
        nats, n = self.nats(texts)
        best = nats.argmin(axis=1)
        least = nats[np.arange(len(nats)), best]
        score = 1 / np.exp(-self.sharpness * (nats - least[:, None])).sum(axis=1)
        names = np.array(self.names, object)[best]
        names[n == 0] = UNKNOWN
        return pd.DataFrame({"lang_pred": names, "score": np.where(n > 0, score, 0.0),
                             "nats": np.where(n > 0, least, 0.0), "rejected": (n == 0) | (least > self.usual)})


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", most_runs: int = MOST_RUNS,
          calibration_texts: int = CALIBRATION_TEXTS) -> Model | None:
    """Models of every language of ``docs``; None if no text has a language and a letter.

    All texts are counted. ``most_runs`` bounds the runs of each length in
    all models together; each language has an equal part of it.
    ``calibration_texts`` are drawn by a hash of their content.
    """
    counts = written(count_runs(docs, text, lang), "character_counts")
    names = sorted(r[0] for r in counts.select("lang").distinct().collect())
    if not names:
        return None
    table = run_shares(counts, max(1, most_runs // len(names))).toArrow()
    levels = []
    for name in names:
        own = table.filter(pc.equal(table["lang"], name))
        levels.append(character_model(own["length"].to_numpy(), own["code"].to_numpy().view(np.uint64), own["share"].to_numpy()))
    model = Model(names, levels)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nats, n = model.nats(batch["text"])
            own = np.array([names.index(x) if x in names else -1 for x in batch["lang"].to_pylist()], np.int64)
            known = (n > 0) & (own >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(own[known]), pa.array(list(nats[known]), pa.list_(pa.float64()))],
                                             names=["own", "nats"])

    luck = F.xxhash64(F.lit(7), F.col(text))
    drawn = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"), luck.alias("luck"))
    drawn = drawn.where("text IS NOT NULL AND lang IS NOT NULL")
    # The draw's bound as a share of the hash range, so that texts needn't be sorted.
    share = min(1.0, calibration_texts / max(1, drawn.select("lang").count()))
    drawn = drawn.where(F.shiftrightunsigned("luck", 33) < int(share * 2 ** 31)).limit(2 * calibration_texts)
    rows = drawn.select("text", "lang").mapInArrow(measure, "own long, nats array<double>").toArrow()
    if not rows.num_rows:
        return model
    own, nats = rows["own"].to_numpy(), np.array(rows["nats"].to_pylist())
    apart, at = nats - nats.min(axis=1, keepdims=True), np.arange(len(own))

    def surprise(sharpness: float) -> float:
        return float((sharpness * apart[at, own] + np.log(np.exp(-sharpness * apart).sum(axis=1))).mean())

    return model._replace(sharpness=min((2.0 ** k for k in range(-1, 8)), key=surprise),
                          usual=float(np.quantile(nats[at, own], 0.999)) * 1.1)


def identify(docs: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, lang_pred, score (0 to 1), nats a character, and rejected.

    Texts that are null or have no letter get ``und``, as all do without a
    model. ``rejected`` marks them, and texts unlike every learned language.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    if model is None:
        return source.select(F.col("id").alias(key), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                             F.lit(0.0).alias("nats"), F.lit(True).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by most_runs

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", BATCH_BYTES)):
            found = pa.RecordBatch.from_pandas(shared.value.predict(batch["text"]), preserve_index=False)
            yield pa.RecordBatch.from_arrays([batch["id"], *found.columns], names=["id", *found.schema.names])

    kind = source.schema["id"].dataType.simpleString()
    out = source.mapInArrow(predict, f"id {kind}, lang_pred string, score double, nats double, rejected boolean")
    return out.withColumnRenamed("id", key)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; fold 1 of 3 took no part in learning."""
    docs = read_table(spark, folder, "documents")
    model = learn(docs.where((fold("doc_id", 3) != 1) & F.col("lang").isNotNull()))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "nats", "rejected")
