"""A quality classifier learned from trusted texts and unlabelled ones.

Only good texts are labelled; all others are a mixture of good and bad. The
share of good texts in that mixture is estimated first: a plain classifier
ranks trusted above unlabelled texts, and among the texts above any rank the
mixture holds at least that share of what the trusted texts hold. Then a
linear model minimises the non-negative unbiased risk: the loss of trusted
texts as good ones, weighted by that share, plus the loss of the mixture as
bad texts less what its good part adds to it. That difference estimates the
risk of the bad texts, which can't be below zero; when it falls below, the
step goes against it, which keeps the model from overfitting.

A text's features are the shares of its single-byte characters and of its byte
pairs, in hashed bins, and a few measures of its form, all taken over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import fold, read_table

PAIRS = 512
BINS = 128 + PAIRS
N_FORM = 8
TRUSTED, UNLABELLED = 8_000, 12_000
KEEP_FROM = 0.3
# Many features say much the same, so each group of them is weighted down before the model weighs them.
GROUPS = np.concatenate([np.full(128, 0.3), np.full(PAIRS, 0.1), np.ones(N_FORM)]).astype(np.float32)


def features(text: str | None) -> np.ndarray:
    """The shares of characters and of hashed byte pairs, then the measures of form; zeros without words."""
    out = np.zeros(BINS + N_FORM, np.float32)
    words = (text or "").split()
    if not words:
        return out
    data = np.frombuffer(text.encode(), np.uint8)
    for i in range(0, len(data), 1 << 20):
        part = data[i:i + (1 << 20) + 1].astype(np.uint16)
        out[128:BINS] += np.bincount((part[:-1] * np.uint16(31) ^ part[1:]) % PAIRS, minlength=PAIRS)
    out[:128] = np.bincount(data, minlength=256)[:128]
    out[:BINS] = np.sqrt(out[:BINS] / len(data))
    n, chars = len(words), len(text)
    letters = np.count_nonzero((data | 32) - 97 < 26) + np.count_nonzero(data >= 0xC3)
    capitals = np.count_nonzero(data - 65 < 26)
    out[BINS:] = (
        sum(map(eq, words, words[1:])) / n,            # words repeated at once
        np.log(len(set(words)) / n + 0.01),            # variety of words
        np.log1p(n),
        np.log1p(chars / n),                           # length of words
        capitals / (letters + 1),
        1 - min(1.0, letters / len(data)),             # marks, digits and blanks
        text.count("\n") / n,
        np.count_nonzero((data > 32) & (data < 48)) / n,  # marks to a word
    )
    return out


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    share: float   # estimated share of good texts among unlabelled ones

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(_scaled(x, self.mean, self.scale) @ self.weights + self.bias)


def _scaled(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    out = x - mean
    out /= scale
    np.clip(out, -8, 8, out=out)
    out *= GROUPS
    return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _descend(good: np.ndarray, mixed: np.ndarray, share: float | None, epochs: int = 150,
             decay: float = 1e-3, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias of least risk; with no ``share`` of the plain classifier of good against mixed texts."""
    luck, n = np.random.default_rng(seed), good.shape[1] + 1

    def gradient(part: np.ndarray, x: np.ndarray) -> np.ndarray:
        return np.append(part @ x, part.sum()) / len(x)  # the bias comes last

    w, m, v, t = np.zeros(n), np.zeros(n), np.zeros(n), 0
    steps = max(1, len(mixed) // 512)
    for epoch in range(epochs):
        for g, u in zip(np.array_split(luck.permutation(len(good)), steps),
                        np.array_split(luck.permutation(len(mixed)), steps)):
            if not len(g) or not len(u):
                continue
            xg, xu = good[g], mixed[u]
            zg, zu = xg @ w[:-1] + w[-1], xu @ w[:-1] + w[-1]
            up = gradient(-_sigmoid(-zg), xg)                  # of the loss of good texts as good
            down_u = gradient(_sigmoid(zu), xu)                # of mixed texts as bad
            if share is None:
                step = up + down_u
            else:
                down_g = gradient(_sigmoid(zg), xg)            # of good texts as bad
                bad_risk = np.logaddexp(0, zu).mean() - share * np.logaddexp(0, zg).mean()
                step = share * up + down_u - share * down_g if bad_risk >= 0 else share * down_g - down_u
            step[:-1] += decay * w[:-1]
            t += 1
            m, v = 0.9 * m + 0.1 * step, 0.999 * v + 0.001 * step * step
            w -= 0.02 * (1 - epoch / epochs) * m / (1 - 0.9 ** t) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w[:-1].astype(np.float32), float(w[-1])


def good_share(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts in a mixture, from the scores that both get.

    The good part of the mixture scores as good texts do, so above any score
    the mixture has at least its share of what the good ones have there. The
    smallest such ratio is the estimate; thresholds that leave under half of
    the good texts are too noisy to count.
    """
    cuts = np.quantile(good, np.linspace(0, 0.5, 51))
    ratios = [(mixed >= c).mean() / max((good >= c).mean(), 1e-9) for c in cuts]
    return float(np.clip(min(ratios), 0.01, 1.0))


def least_risk_cut(good: np.ndarray, mixed: np.ndarray, share: float) -> float:
    """The score from which on texts count as good with the fewest errors, as far as the two samples tell.

    Errors are good texts below the cut, and what the mixture has above it
    beyond its good part. Cuts that differ by a thousandth of the texts are as
    good as each other; one nearer to the bad texts is taken, since a good
    text lost can't be had back.
    """
    cuts = np.unique(mixed)
    below_good, below_mixed = (np.searchsorted(np.sort(x), cuts) / len(x) for x in (good, mixed))
    risk = share * below_good + np.maximum(0, 1 - below_mixed - share * (1 - below_good))
    best = cuts[risk <= risk.min() + 0.001]
    return float(best[0] + (best[-1] - best[0]) / 3)


def fit(good: np.ndarray, mixed: np.ndarray, cut: float = KEEP_FROM) -> Model:
    """The model from features of trusted texts and of a sample of all texts.

    Scores are set so that the cut of least risk is ``cut``. A mixture without
    bad texts then loses almost none.
    """
    # Summed without a copy of the samples, which would be the largest thing in memory.
    n = len(good) + len(mixed)
    mean = sum(x.sum(axis=0, dtype=np.float64) for x in (good, mixed)) / n
    squares = sum(np.einsum("ij,ij->j", x, x, dtype=np.float64) for x in (good, mixed)) / n
    scale = (np.sqrt(np.maximum(0, squares - mean ** 2)) + 1e-3).astype(np.float32)
    mean = mean.astype(np.float32)
    good, mixed = (_scaled(x, mean, scale) for x in (good, mixed))
    # The plain classifier learns from one half and ranks the other.
    w, b = _descend(good[::2], mixed[::2], None)
    share = good_share(good[1::2] @ w + b, mixed[1::2] @ w + b) if len(good) > 1 and len(mixed) > 1 else 0.5
    weights, _ = _descend(good, mixed, share)
    bias = np.log(cut / (1 - cut)) - least_risk_cut(good @ weights, mixed @ weights, share)
    return Model(mean, scale, weights, float(bias), share)


def learn(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
          most_trusted: int = TRUSTED, most_unlabelled: int = UNLABELLED) -> Model | None:
    """Fit the classifier on texts of ``docs``; ``trusted`` holds the ids of good ones.

    At most ``most_trusted`` trusted and ``most_unlabelled`` other texts are
    drawn, by a hash of their ids, so the model's cost doesn't grow with the
    corpus. None is returned if there are no trusted texts.
    """
    def drawn(ids: DataFrame, salt: int, most: int) -> DataFrame:
        ids = ids.select(F.col(key).alias("id")).where("id IS NOT NULL")
        return ids.orderBy(F.xxhash64("id", F.lit(salt)), "id").limit(most).distinct()

    good = drawn(trusted.join(docs.select(key), key, "left_semi"), 1, most_trusted).withColumn("good", F.lit(True))
    mixed = drawn(docs, 2, most_unlabelled).withColumn("mixed", F.lit(True))
    sample = good.join(mixed, "id", "full")  # bounded by the two limits

    @F.pandas_udf("binary")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.float16).tobytes() for t in texts])

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    rows = texts.dropDuplicates(["id"]).select("good", "mixed", measured("text").alias("x")).collect()
    good, mixed = (np.frombuffer(b"".join(r["x"] for r in rows if r[k]), np.float16).reshape(-1, BINS + N_FORM).astype(np.float32)
                   for k in ("good", "mixed"))
    del rows
    return fit(good, mixed) if len(good) and len(mixed) else None


def quality_score(model: Model | None, text: Column) -> Column:
    """The probability that a text is good, from its whole content; 0.5 for all without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [texts.iloc[i:i + 1024] for i in range(0, len(texts), 1024)]
            found = [model.score(np.stack([features(t) for t in part])) for part in parts]
            yield pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return score(text)


def learn_from_labels(spark: SparkSession, folder: str) -> Model | None:
    """The classifier learned from the labelled good documents outside fold 0 of 5."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return learn(docs.where(fold("doc_id", 5) != 0),
                 labels.where((F.col("quality") == 1) & (fold("doc_id", 5) != 0)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; fold 0 of 5 took no part in learning."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                         quality_score(learn_from_labels(spark, folder), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
