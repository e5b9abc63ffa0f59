"""Quality rules combined by weak supervision, without labels.

A text can be bad in several ways: full of symbols, repeating itself,
shouting. Several overlapping rules look for each fault. A rule votes a text
good or bad where its measures speak clearly, and abstains in between. No rule
is trusted outright: for each fault, expectation maximisation finds from the
votes of all documents how common the fault is and how often each rule errs
on good and on bad texts, so a rule that often contradicts the others loses
its weight. A document's quality is the probability that it has no fault.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, without_blanks
from salesmart.session import written

BLANK = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "[#*$%&|<>]"
# A word from its first character on that belongs in code, tables or links rather than in prose.
ODD_WORD = "[\\p{S}#*%&@\\\\_/\\[\\]{}][^ \\t\\n\\x0B\\f\\r]*"
ROUNDS = 500


def measures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The id and the measures of every text; zeros for a null text."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), whole.alias("text"),
                       F.filter(F.split(whole, BLANK), lambda w: w != "").alias("words"),
                       F.filter(F.split(whole, "\n"), lambda x: x.rlike("[^ \\t\\x0B\\f\\r]")).alias("lines"))
    n = F.size("words")
    # A window of three words by its first one's place and a hash of the three.
    hashes = F.when(n >= 3, F.zip_with(
        F.zip_with(F.slice("words", 1, n - 2), F.slice("words", 2, n - 2), lambda a, b: F.xxhash64(a, b)),
        F.slice("words", 3, n - 2), lambda h, c: F.xxhash64(h, c))).otherwise(F.array().cast("array<long>"))
    rows = rows.select(
        "id", n.alias("n_words"), hashes.alias("windows"),
        F.length(without_blanks(F.col("text"))).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count("text", F.lit(ODD_WORD)).alias("n_odd_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        F.regexp_count("text", F.lit("[.!?,;:]")).alias("n_marks"),
        F.size(F.array_distinct("words")).alias("n_different"))
    return rows.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", _repeat_words().alias("n_repeat_words"),
                       "n_lines", "n_odd_words", "n_capitals", "n_marks", "n_different")


def _repeat_words() -> Column:
    """Words in windows that stand twice or more in the text, from the column ``windows``.

    The windows are sorted by hash, so equal ones are neighbours; texts whose
    windows all differ, as most do, are not sorted at all.
    """
    n = F.size("windows")
    placed = F.array_sort(F.arrays_zip(F.col("windows").alias("h"), F.sequence(F.lit(1), n).alias("at")))
    # Each neighbouring pair of equal windows gives both places.
    pairs = F.transform(F.array(placed), lambda p: F.zip_with(
        F.slice(p, 1, n - 1), F.slice(p, 2, n - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))))
    places = F.array_distinct(F.flatten(F.element_at(pairs, 1)))
    words = F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2))))
    return F.when(F.size(F.array_distinct("windows")) == n, 0).otherwise(F.size(words))


class Rule(NamedTuple):
    """Votes on one fault: bad where the one condition on the measures holds, good where the other does."""

    name: str
    fault: str
    bad: str
    good: str


RULES = (
    Rule("symbols", "symbols", "n_symbols > 0.2 * n_words", "n_symbols <= 0.01 * n_words"),
    Rule("odd_words", "symbols", "n_odd_words > 0.2 * n_words", "n_odd_words <= 0.05 * n_words"),
    Rule("long_words", "symbols", "word_chars > 15 * n_words", "word_chars BETWEEN 3 * n_words AND 8 * n_words"),
    Rule("repeated_windows", "repeats", "n_repeat_words > 0.4 * n_words", "n_repeat_words <= 0.1 * n_words"),
    Rule("repeated_lines", "repeats", "n_dup_lines > 0.5 * n_lines", "n_dup_lines <= 0.1 * n_lines"),
    Rule("few_words", "repeats", "n_words >= 50 AND n_different < sqrt(n_words)", "n_different >= 2 * sqrt(n_words)"),
    Rule("capitals", "shouting", "n_capitals > 0.3 * word_chars", "n_capitals <= 0.1 * word_chars"),
    Rule("marks", "shouting", "n_marks > 0.9 * n_words", "n_marks BETWEEN 0.02 * n_words AND 0.5 * n_words"),
)


def vote(rule: Rule) -> Column:
    """Whether the rule calls a text good; null if it abstains, as all do on texts without words."""
    return F.when(F.col("n_words") > 0, F.when(F.expr(rule.bad), False).when(F.expr(rule.good), True))


class Fault(NamedTuple):
    """The share of texts without a fault, and how often each rule condemns texts without and with it, when it votes."""

    good_share: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def odds(self, name: str, good: bool) -> float:
        """Logarithm of how much a vote speaks for a text."""
        a, b = self.on_good[name], self.on_bad[name]
        return math.log((1 - a) / (1 - b) if good else a / b)

    @property
    def before(self) -> float:
        """Logarithm of the odds before any vote."""
        return math.log(self.good_share / (1 - self.good_share))


# What is assumed before any vote is seen, with the weight of so many texts. It
# settles which of the two kinds of text is the bad one, and is soon outweighed.
ASSUMED_GOOD, ASSUMED_ON_GOOD, ASSUMED_ON_BAD, ASSUMED_TEXTS = 0.9, 0.05, 0.5, 10


def estimate(patterns: Mapping[tuple[bool | None, ...], int], names: Sequence[str], rounds: int = ROUNDS) -> Fault:
    """Expectation maximisation over the numbers of texts with the same votes on one fault.

    Each round takes every pattern's probability of being good from the rates
    so far, and the rates from the texts weighted by it. An abstention says nothing.
    """
    found = Fault(ASSUMED_GOOD, dict.fromkeys(names, ASSUMED_ON_GOOD), dict.fromkeys(names, ASSUMED_ON_BAD))
    for _ in range(rounds):
        parts = []
        for votes, n in patterns.items():
            odds = found.before + sum(found.odds(name, v) for name, v in zip(names, votes) if v is not None)
            good = n / (1 + math.exp(-odds))
            parts.append((votes, good, n - good))

        def rate(i: int, kind: int, assumed: float) -> float:
            voted = sum(p[kind] for p in parts if p[0][i] is not None)
            condemned = sum(p[kind] for p in parts if p[0][i] is False)
            return (condemned + ASSUMED_TEXTS * assumed) / (voted + ASSUMED_TEXTS)

        share = (sum(p[1] for p in parts) + ASSUMED_TEXTS * ASSUMED_GOOD) / (sum(patterns.values()) + ASSUMED_TEXTS)
        new = Fault(share, {name: rate(i, 1, ASSUMED_ON_GOOD) for i, name in enumerate(names)},
                    {name: rate(i, 2, ASSUMED_ON_BAD) for i, name in enumerate(names)})
        moved = max(abs(new.good_share - found.good_share), *[
            abs(b[name] - a[name]) for a, b in zip(found[1:], new[1:]) for name in names])
        found = new
        if moved < 1e-5:
            break
    return found


def accuracies(votes: DataFrame, rules: tuple[Rule, ...] = RULES) -> dict[str, Fault]:
    """Per fault what the votes of all documents tell about it and its rules.

    Only the numbers of equal votes leave the cluster: three to the power of
    the number of rules at most, whatever the number of documents.
    """
    names = [r.name for r in rules]
    counts = votes.groupBy(*names).count().collect()
    out = {}
    for fault in dict.fromkeys(r.fault for r in rules):
        own = [r.name for r in rules if r.fault == fault]
        patterns = Counter()
        for row in counts:
            patterns[tuple(row[name] for name in own)] += row["count"]
        out[fault] = estimate(patterns, own)
    return out


def probability(found: Mapping[str, Fault]) -> Column:
    """The probability that a text has none of the faults, from the votes in the columns named for the rules."""
    out = F.lit(1.0)
    for fault in found.values():
        odds = F.lit(fault.before)
        for name in fault.on_good:
            odds = odds + F.when(F.col(name), fault.odds(name, True)).when(~F.col(name), fault.odds(name, False)).otherwise(0.0)
        out = out / (1 + F.exp(-odds))
    return out


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES,
          from_probability: float = 0.5) -> DataFrame:
    """Per row: the id, its measures, base_failed, kept, the probability of being good, and each rule's vote.

    ``base_failed`` holds for texts under 50 words, null and empty ones too,
    and for those with over half of their words in repeated windows of three;
    they are not kept whatever the votes.
    """
    votes = written(measures(docs, key, text).withColumns({r.name: vote(r) for r in rules}), "votes")
    found = accuracies(votes, rules)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quality = probability(found)
    longs = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return votes.select(F.col("id").alias(key), *longs, failed.alias("base_failed"),
                        (~failed & (quality >= from_probability)).alias("kept"), quality.alias("quality"),
                        *[r.name for r in rules])


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and verdict of every document."""
    return judge(read_table(spark, folder, "documents"))
