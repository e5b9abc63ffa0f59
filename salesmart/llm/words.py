"""Words of many texts at once, as Arrow arrays inside a task.

A batch of texts is split at blanks and its words are numbered, so that
costly work is done once for each different word and gathered per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 24 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``most`` bytes at most (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(number of each word in order, where each text's words start and the end, the different words).

    An empty word may stand where a text starts or ends with a blank.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    coded = lists.flatten().dictionary_encode()
    starts = lists.offsets.to_numpy().astype(np.int64)
    return coded.indices.to_numpy(), starts - starts[0], coded.dictionary


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for a text without any."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.result_type(values.dtype, np.float32)
                     if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


class WordMemory:
    """Results of a function of words, kept for the words seen last, up to a number of them."""

    def __init__(self, work: Callable[[pa.Array], pa.Array], kind: pa.DataType, most: int = 1_500_000):
        self.work, self.kind, self.most = work, kind, most
        self.forget()

    def forget(self) -> None:
        self.words, self.results = pa.array([], pa.string()), pa.array([], self.kind)

    def __call__(self, words: pa.Array) -> pa.Array:
        """The result of each of the words, which must differ from each other."""
        if len(self.words) + len(words) > self.most:
            self.forget()
        at = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().copy()
        new = at < 0
        if new.any():
            fresh = words.filter(pa.array(new))
            at[new] = len(self.words) + np.arange(len(fresh))
            self.words = pa.concat_arrays([self.words, fresh])
            self.results = pa.concat_arrays([self.results, self.work(fresh)])
        return self.results.take(pa.array(at))
