"""Words of texts as 64-bit ids, in numpy arrays, for operators that work on Arrow batches.

A word is a run of bytes other than the space and the control characters 9 to
13; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
REMEMBERED_WORDS = 400_000


class WordIds(dict):
    """Maps a word to its XXH64 and remembers a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def text_runs(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Split a column into runs of whole texts of about ``limit`` bytes: (first row, texts). Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, texts.slice(first, last - first).to_pylist()
        first = last


def id_runs(texts: pa.Array, ids: WordIds, closing: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word ids, starts) per run of texts.

    ``starts`` has one more entry than the run has texts. ``closing`` is an id
    added after each text's words.
    """
    for first, run in text_runs(texts):
        flat: list[int] = []
        starts = np.zeros(len(run) + 1, np.int64)
        for k, text in enumerate(run):
            flat += map(ids.__getitem__, text.lower().split())
            if closing is not None:
                flat.append(closing)
            starts[k + 1] = len(flat)
        yield first, np.array(flat, np.uint64), starts


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``starts``; zero for empty spans."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[starts[1:]] - total[starts[:-1]]
