"""Finding secrets in texts: keywords first, expressions only at their hits, then checksums.

One pass of an Aho-Corasick automaton finds the keywords that every secret
of a kind must hold. An expression is tried only where a keyword stands, and
anchored there. Tokens with a checksum inside are reported only if it holds.
Runs of hexadecimal digits have no keyword; they are found by their length.
"""

from __future__ import annotations

import functools
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Prefixes of access tokens that end in six base-62 digits, the CRC-32 of the 30 characters before them.
CHECKED = re.compile(r"(?:ghp|gho|ghu|ghs|ghr|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KINDS = ("assign", "access", "hex", "checked")
KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
            "api_key": "assign", "akia": "access", "ghp_": "checked", "gho_": "checked", "ghu_": "checked",
            "ghs_": "checked", "ghr_": "checked", "npm_": "checked"}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@functools.cache
def keyword_automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum(body: str) -> str:
    """Six base-62 digits of the CRC-32 of ``body``."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS[digit] + digits
    return digits


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, kind's number in KINDS, end) of each secret, in order, in code points.

    Per kind the matches are the leftmost ones that don't overlap; those too
    short or with a wrong checksum are dropped after that.
    """
    if not text:
        return []
    spans = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only: places stay
    for last, (kind, length) in keyword_automaton().iter(lowered):
        start = last + 1 - length
        if start < free[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if not match:
            continue
        free[kind] = match.end()
        if (kind == "assign" and len(match[2]) >= 12 or kind == "access" and match.end() - start >= 18
                or kind == "checked" and checksum(match[1]) == match[2]):
            spans.append((start, KINDS.index(kind), match.end()))
    return sorted(spans)


def as_text(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, counts of base spans, their digest, and all spans as ``kind:start:end``.

    A null or empty text has none; the digest is then that of empty text.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for spans in map(find_secrets, texts):
                base = [x for x in spans if x[1] < 3]
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                rows.append((*counts, hashlib.sha256(as_text(base).encode()).hexdigest(), as_text(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(key), scanned(F.col(text)).alias("found")).select(key, "found.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where the secrets of every document lie."""
    return scan(read_table(spark, folder, "documents"))
