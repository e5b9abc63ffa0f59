"""Token counts of greedy longest-match tokenisation, without building the tokens.

The vocabulary is a trie. Where a word leaves the trie, the longest tokens
that cover what was read so far are already known for that node: their number
is added, and matching goes on from the node that holds the rest (its failure
link). So each character is read once, however long the tokens are.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, tokenizer_file
from salesmart.llm.words import WordMemory, numbered_words, slices, sums

WORD_END = "</w>"


class LongestMatch:
    """Counts the greedy longest-match tokens of words, for a vocabulary with marked word ends.

    A word is a row of symbols; its last one is another symbol than the same
    letter inside a word. A word that the vocabulary can't cover is one token.
    """

    def __init__(self, vocabulary: list[str]):
        self.next: list[dict[str, int]] = [{}]
        ends = [False]
        for token in vocabulary:
            node = 0
            for symbol in self.symbols(token.removesuffix(WORD_END), token.endswith(WORD_END)):
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][symbol]
            ends[node] = node > 0
        # By depth: the node of what remains after the longest tokens, and how many those are; -1 if none fit.
        self.rest, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for node in level:
                for symbol, child in self.next[node].items():
                    below.append(child)
                    if ends[child]:
                        self.rest[child], self.popped[child] = 0, 1
                        continue
                    at, n = self.rest[node], self.popped[node]
                    while at >= 0 and symbol not in self.next[at]:
                        at, n = self.rest[at], n + self.popped[at]
                    if at >= 0:
                        self.rest[child], self.popped[child] = self.next[at][symbol], n
            level = below

    @staticmethod
    def symbols(letters: str, ended: bool = True) -> list[str]:
        return [*letters[:-1], letters[-1:] + WORD_END] if ended else list(letters)

    def count(self, letters: str) -> int:
        """The number of tokens of one word."""
        node = n = 0
        for symbol in self.symbols(letters):
            while symbol not in self.next[node]:
                n, node = n + self.popped[node], self.rest[node]
                if node < 0:
                    return 1
            node = self.next[node][symbol]
        while node:
            n, node = n + self.popped[node], self.rest[node]
            if node < 0:
                return 1
        return n


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves, the others in turn for
    the letters from code point 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordCounts:
    """Token counts of blank-separated words, parted further as the vocabulary's tokenizer does."""

    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.matcher = LongestMatch(list(json.load(file)["model"]["vocab"]))
        self.letters = byte_letters()
        self.memory = WordMemory(self._work, pa.int32())

    def count(self, word: str) -> int:
        parts = self.PARTS.findall(unicodedata.normalize("NFC", word).lower())
        return sum(self.matcher.count(part.encode().decode("latin-1").translate(self.letters)) for part in parts)

    def _work(self, words: pa.Array) -> pa.Array:
        return pa.array([self.count(w) for w in words.to_pylist()], pa.int32())

    def __call__(self, texts: pa.Array) -> np.ndarray:
        index, starts, words = numbered_words(texts)
        return sums(self.memory(words).to_numpy()[index], starts)


@functools.lru_cache(maxsize=1)
def word_counts(path: str) -> WordCounts:
    """One matcher for each worker process, kept from task to task."""
    return WordCounts(path)


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id and n_tokens of the whole text; 0 for a null or blank text.

    ``vocabulary`` is the path of a tokenizers file with a byte-level
    vocabulary and marked word ends, readable on every machine.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = word_counts(vocabulary)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(count(batch["text"]), pa.int64())],
                                             names=["id", "n_tokens"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(counted, f"id {kind}, n_tokens long").withColumnRenamed("id", key)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
