"""Chat formatting by columnar byte assembly.

All turns of a batch are written into one Arrow buffer at once: the lengths of
headers, roles and texts give every segment's place in it, and one index moves
all bytes there. The result marks which characters a model should learn from.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# Strings that steer a model, of this template and of others. In a text, each
# gets one backslash more after its first character.
CONTROLS = [OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
ESCAPE = rf"([<\[])(\\*)({_TAILS})"
UNESCAPE = rf"([<\[])\\(\\*)({_TAILS})"
BYTES_AT_ONCE = 8 << 20


def _escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), pattern=ESCAPE, replacement=r"\1\\\2\3")


def unescaped(text: str) -> str:
    return re.sub(UNESCAPE, r"\1\2\3", text)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A string column's data with each value's start and length."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), at[:-1], np.diff(at)


def assemble(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Format conversations whose turns lie one after the other, ``turns`` of them in each.

    Returns the formatted strings, and for each the ``start`` and ``length`` of
    the spans to learn from, in code points.
    """
    constants = np.frombuffer(f"{OPEN}\n{CLOSE}\n".encode(), np.uint8)
    opening, closing = len(OPEN), len(CLOSE) + 1
    plain_roles = pc.replace_substring(pc.replace_substring(roles.fill_null(""), "\\", "\\\\"), "\n", "\\n")
    role_data, role_at, role_n = _bytes(_escaped(plain_roles))
    text_data, text_at, text_n = _bytes(_escaped(texts))
    pool = np.concatenate((constants, role_data, text_data))
    count = len(role_n)
    # Five segments a turn: opening mark, role, line end, text, closing mark.
    source = np.stack((np.zeros(count, np.int64), len(constants) + role_at, np.full(count, opening),
                       len(constants) + len(role_data) + text_at, np.full(count, opening + 1)), axis=1).ravel()
    length = np.stack((np.full(count, opening), role_n, np.ones(count, np.int64), text_n, np.full(count, closing)), axis=1).ravel()
    ends = np.concatenate(([0], np.cumsum(length)))
    out = np.empty(ends[-1], np.uint8)
    np.take(pool, np.repeat(source - ends[:-1], length) + np.arange(ends[-1]), out=out)

    cuts = np.concatenate(([0], np.cumsum(turns)))
    offsets = ends[cuts * 5]
    formatted = pa.Array.from_buffers(pa.large_string(), len(turns), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])
    # Bytes that continue a character do not count as code points.
    points = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    learned = pc.equal(roles, LEARNED_ROLE).fill_null(False).to_numpy(zero_copy_only=False)
    first = points[ends[3::5][:count]]
    begins = np.repeat(points[offsets[:-1]], turns)
    spans = pa.StructArray.from_arrays(
        [pa.array((first - begins)[learned]), pa.array((points[ends[4::5][:count]] - first)[learned])], ["start", "length"])
    per_row = np.concatenate(([0], np.cumsum(learned)))[cuts]
    return formatted, pa.ListArray.from_arrays(pa.array(per_row.astype(np.int32)), spans)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` text, and the ``loss_spans`` that hold what assistants say.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in
    order of ``turn``, null first; ties and repeated rows are all kept, in order
    of role and text. Null roles and texts are empty, rows without ``conv_id``
    form a conversation. Other columns are ignored; an empty table gives an
    empty result. A conversation is one value, so it has to fit into a task.
    """
    spans = "array<struct<start:bigint,length:bigint>>"

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1)
            sizes = pc.list_value_length(rows).to_numpy(zero_copy_only=False)
            inner = rows.flatten()
            roles, texts = (pa.concat_arrays([inner.field(k)]).cast(pa.large_string()) for k in (1, 2))
            weights = np.concatenate(([0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False) + 64)))
            cuts = np.concatenate(([0], np.cumsum(sizes)))
            first = 0
            while first < len(sizes):
                last = max(first + 1, int(np.searchsorted(weights[cuts], weights[cuts[first]] + BYTES_AT_ONCE, side="right")) - 1)
                own = slice(cuts[first], cuts[last])
                formatted, learned = assemble(roles[own], texts[own], sizes[first:last])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), formatted.cast(pa.string()), learned],
                    ["conv_id", "formatted", "loss_spans"])
                first = last

    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.select("conv_id", "turns").mapInArrow(format_batches, f"conv_id long, formatted string, loss_spans {spans}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts, as they were before formatting."""
    found = []
    for part in formatted.split(OPEN)[1:]:
        role, _, text = part.removesuffix("\n").removesuffix(CLOSE).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))
        found.append((role, unescaped(text)))
    return found


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests.

    ``n_turns``; ``turns_sha256`` of every role and text, each followed by a
    line end; ``loss_chars`` and ``loss_sha256`` of all text to learn from;
    ``formatted_chars``.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, formatted, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_turns(formatted)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                loss = "".join(unescaped(formatted[s["start"] : s["start"] + s["length"]]) for s in spans)
                rows.append((conv, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return conversations.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
