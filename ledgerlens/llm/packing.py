"""Packing of documents into sequences of bounded length for training.

Documents keep their order. Each task tokenizes its documents, lays the ids end
to end and looks for the cheapest cuts by dynamic programming: a sequence costs
the padding it needs, and a cut costs little at the end of a document, more at the
end of a sentence and most inside one. The best start of a sequence that ends at a
given place is the least value in a sliding window over all places before it, which
a monotone queue holds ready. Sequences whose length is a power of two, 128 at
least, go without padding; their few possible starts are looked up.

Long runs of documents are cut piece by piece: the last sequences of a piece stay
open until more documents have come, so only a task's last sequence is short.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
#: What a cut costs, in tokens of padding, and what each sequence costs, which favours full ones.
SENTENCE_CUT, WORD_CUT, SEQUENCE = 4, 32, 2
#: The shortest sequence that may go without padding.
SHORTEST = 128
#: Tokens that are cut at once, and how many windows of them wait for what comes next.
CUT_AT_ONCE, LEFT_OPEN = 1 << 19, 8
TEXT_AT_ONCE = 1 << 20

#: How the tokenizer splits a text into words.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: A space here always starts a new word, so a text can be tokenized in parts.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
SENTENCE_END = re.compile(rb"[.!?][\"')\]]*$")
LINE_END = re.compile("(?:\n|。|！|？)$".encode())


def load_tokenizer(rank_file: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from its rank file; strings of special tokens are ordinary text."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def text_ids(tokenizer: tiktoken.Encoding, text: str | None, at_once: int = TEXT_AT_ONCE) -> np.ndarray:
    """The ids of a whole text; a long one is tokenized in parts, with the same result."""
    parts, first, text = [], 0, text or ""
    while len(text) - first > at_once:
        space = BETWEEN_WORDS.search(text, first + at_once)
        last = space.start() if space else len(text)
        parts.append(tokenizer.encode_to_numpy(text[first:last], disallowed_special=()))
        first = last
    parts.append(tokenizer.encode_to_numpy(text[first:], disallowed_special=()))
    return np.concatenate(parts).astype(np.uint32) if len(parts) > 1 else parts[0].astype(np.uint32)


def token_marks(tokenizer: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every id, whether it ends in a full stop, ends a line, and starts with white space."""
    tokens = [tokenizer.decode_single_token_bytes(k) for k in range(tokenizer.n_vocab)]
    return (np.array([bool(SENTENCE_END.search(t)) for t in tokens]), np.array([bool(LINE_END.search(t)) for t in tokens]),
            np.array([t[:1].isspace() for t in tokens]))


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, marks: tuple[np.ndarray, np.ndarray, np.ndarray],
               gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Where documents that lie end to end may be cut, and what each cut costs.

    Each document ends in a closing id, which stays with the id before it. No
    two places are more than ``gap`` ids apart, nor is the first one from 0.
    """
    stops, lines, spaces = marks
    after = np.append(spaces[ids[1:]], True)
    after[doc_ends - 1] = True
    sentence = (stops[ids] & after) | lines[ids]
    sentence[doc_ends[doc_ends > 1] - 2] = False
    sentence[doc_ends - 1] = True
    places = np.flatnonzero(sentence) + 1
    costs = np.full(len(places), SENTENCE_CUT)
    costs[np.searchsorted(places, doc_ends)] = 0
    bounds = np.concatenate(([0], places))
    wide = np.flatnonzero(np.diff(bounds) > gap)
    inner = np.concatenate([np.arange(bounds[k] + gap, bounds[k + 1], gap) for k in wide] or [places[:0]])
    where = np.searchsorted(places, inner)
    return np.insert(places, where, inner), np.insert(costs, where, WORD_CUT)


def best_cuts(places: np.ndarray, costs: np.ndarray, window: int) -> list[int]:
    """The cheapest places to end sequences at, the last place included.

    ``places`` rise by at most ``window``, beginning from 0, which is not among them.
    """
    starts = np.concatenate(([0], places))
    exact = defaultdict(list)
    for power in range(SHORTEST.bit_length() - 1, window.bit_length()):
        wanted = starts - (1 << power)
        found = np.minimum(np.searchsorted(starts, wanted), len(starts) - 1)
        hits = np.flatnonzero(starts[found] == wanted)
        for end, start in zip(hits.tolist(), found[hits].tolist()):
            exact[end].append(start)
    at, cost = starts.tolist(), [0, *(costs + SEQUENCE).tolist()]
    total, came, keys = [0] * len(at), [0] * len(at), [0] * len(at)
    queue = deque([0])
    for end in range(1, len(at)):
        place = at[end]
        while at[queue[0]] < place - window:
            queue.popleft()
        start = queue[0]
        least = keys[start] + window - place
        for other in exact.get(end, ()):
            if total[other] < least:
                least, start = total[other], other
        total[end], came[end] = least + cost[end], start
        key = keys[end] = total[end] + place
        while queue and keys[queue[-1]] > key:
            queue.pop()
        queue.append(end)
    cuts, end = [], len(at) - 1
    while end:
        cuts.append(at[end])
        end = came[end]
    return cuts[::-1]


class Packer:
    """Takes documents in order and gives out pieces once their sequences are settled."""

    def __init__(self, marks: tuple[np.ndarray, np.ndarray, np.ndarray], window: int):
        self.marks, self.window = marks, window
        self.docs: list[tuple[object, np.ndarray, int]] = []  # id, token ids, how many of them are given out
        self.size = self.sequence = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, 0))
        self.size += len(ids)

    def pieces(self, finished: bool) -> Iterator[tuple]:
        """(document, start, ids, length of the document, sequence, offset) for all settled sequences."""
        if not self.docs:
            return
        waiting = [ids[start:] for _, ids, start in self.docs]
        places = cut_places(np.concatenate(waiting), np.cumsum([len(w) for w in waiting]), self.marks, max(1, self.window // 8))
        cuts = best_cuts(*places, self.window)
        if not finished:
            cuts = [c for c in cuts if c <= self.size - LEFT_OPEN * self.window]
        place = offset = doc = 0
        for cut in cuts:
            while place < cut:
                doc_id, ids, start = self.docs[doc]
                length = min(len(ids) - start, cut - place)
                yield doc_id, start, ids[start : start + length], len(ids), self.sequence, offset
                place, offset = place + length, offset + length
                self.docs[doc] = doc_id, ids, start + length
                doc += start + length == len(ids)
            self.sequence, offset = self.sequence + 1, 0
        self.docs, self.size = self.docs[doc:], self.size - place


def pack(docs: DataFrame, tokenizer: tiktoken.Encoding, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Cut and join all documents into sequences of at most ``window`` token ids.

    One row per piece of a document: its id, ``start`` (ids of the document
    before it), ``length``, ``ids`` (32-bit little-endian), ``doc_tokens`` (with
    ``end_id``, which closes every document), ``sequence_id`` and ``offset``
    there. Null and empty texts consist of the closing id. Repeated rows are
    packed as often as they come, whatever their id; other columns are ignored.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = rows.schema[0].dataType
    marks = token_marks(tokenizer)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = Packer(marks, window), TaskContext.get().partitionId() << 33

        def settled(finished: bool) -> Iterator[pa.RecordBatch]:
            found = list(packer.pieces(finished))
            if found:
                ids, starts, parts, sizes, sequences, offsets = zip(*found)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, id_type), pa.array(starts, pa.int64()), pa.array([len(p) for p in parts], pa.int64()),
                    pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary()), pa.array(sizes, pa.int64()),
                    pa.array([first + s for s in sequences], pa.int64()), pa.array(offsets, pa.int64()),
                ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, np.append(text_ids(tokenizer, text.as_py()), np.uint32(end_id)))
                if packer.size >= CUT_AT_ONCE:
                    yield from settled(False)
        yield from settled(True)

    return rows.mapInArrow(of_batches, f"doc_id {kind.simpleString()}, start long, length long, ids binary, "
                                       "doc_tokens long, sequence_id long, offset long")
