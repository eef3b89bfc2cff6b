"""Chat formatting by columnar byte assembly, and the reader that takes it apart again.

A conversation becomes one text with marked turns.  A batch of turns is laid out as a
whole: segment lengths give cumulative offsets, and headers, roles and contents are
scattered into one preallocated buffer that backs the Arrow result.  Control marks
inside texts are escaped, so reading the result back gives the same turns.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolab.llm.common import task_count

OPEN, CLOSE = b"<|im_start|>", b"<|im_end|>\n"


def escape(texts: pa.Array) -> pa.Array:
    """Texts without the pair ``<|``: it gets a backslash inside, and so do pairs that have some already."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: bytes) -> bytes:
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", text)


def escape_roles(roles: pa.Array) -> pa.Array:
    """Roles on one line: backslashes and line breaks are escaped before the marks."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def unescape_role(role: bytes) -> bytes:
    return re.sub(rb"\\(.)", lambda m: b"\n" if m[1] == b"n" else m[1], unescape(role))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all turns in a row, where each turn begins (and the last ends), and the span of its text."""
    parts = []
    for column in (roles, texts):
        column = column.cast(pa.large_string())
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        parts.append((data, bounds[:-1] - bounds[0], np.diff(bounds)))
    (role, role_at, role_len), (text, text_at, text_len) = parts
    fixed = len(OPEN) + 1 + len(CLOSE)
    begins = np.concatenate([[0], np.cumsum(role_len + text_len + fixed)])
    out = np.empty(begins[-1], np.uint8)
    to_role = begins[:-1] + len(OPEN)
    to_text = to_role + role_len + 1
    for mark, at in ((OPEN, begins[:-1]), (b"\n", to_text - 1), (CLOSE, begins[1:] - len(CLOSE))):
        out[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for data, source, target, length in ((role, role_at, to_role, role_len), (text, text_at, to_text, text_len)):
        out[np.arange(len(data)) + np.repeat(target - source, length)] = data
    return out, begins, np.stack([to_text, to_text + text_len], axis=1)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", *, learn_from: str = "assistant") -> DataFrame:
    """One formatted text per conversation with the spans that bear loss.

    Returns the id, ``part``, ``text`` and ``loss`` (begin and end bytes in ``text``, in
    turn, of every text whose role is ``learn_from``).  A conversation that crosses a
    batch continues in the next ``part``, always between turns, so its size is not
    bounded by memory.  Turns go by number, null first, then by role and text; repeated
    turns stay.  Null roles and texts are empty.  Parts of a conversation are in one
    partition, in order.
    """
    columns = [F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), *(F.coalesce(c, F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text")))]
    dealt = turns.select(columns).repartition(task_count(turns.sparkSession), "id").sortWithinPartitions("id", "turn", "role", "text")

    def write(batches):
        last, part = object(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                piece = batch.slice(at, 4096)
                ids, roles = piece.column(0).to_pylist(), piece.column(1)
                out, begins, spans = assemble(escape_roles(roles), escape(piece.column(2)))
                first = np.array([i for i, x in enumerate(ids) if not i or x != ids[i - 1]])
                parts = []
                for i in first:
                    part = part + 1 if ids[i] == last else 0
                    parts.append(part)
                    last = ids[i]
                bounds = np.append(first, len(ids))
                marked = pc.equal(roles, learn_from).to_numpy(zero_copy_only=False)
                within = spans - np.repeat(begins[first], np.diff(bounds))[:, None]
                counts = np.concatenate([[0], np.cumsum(marked)])[bounds] * 2
                text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(begins[bounds].astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
                loss = pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), pa.array(within[marked].ravel()))
                yield pa.RecordBatch.from_arrays([piece.column(0).take(pa.array(first)), pa.array(parts, pa.int32()), text, loss], ["id", "part", "text", "loss"])

    kind = dealt.schema["id"].dataType.simpleString()
    return dealt.select("id", "role", "text").mapInArrow(write, f"id {kind}, part int, text string, loss array<long>").withColumnRenamed("id", id_col)


def read_turns(text: bytes) -> list[tuple[bytes, bytes]]:
    """Roles and texts of a formatted text."""
    turns, at = [], 0
    while at < len(text):
        line, end = text.index(b"\n", at), text.index(CLOSE, at)
        turns.append((unescape_role(text[at + len(OPEN) : line]), unescape(text[line + 1 : end])))
        at = end + len(CLOSE)
    return turns


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations as read from their texts and loss spans, part by part.

    Takes the result of ``format_conversations`` with its partitions as they are.
    Returns the id, ``n_turns``, ``turns_sha256`` (role, line break, text and line break
    of every turn), ``loss_chars`` and ``loss_sha256`` (all text that bears loss) and
    ``formatted_chars``.
    """
    names = [id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches):
        held = None
        for batch in batches:
            done = []
            for key, part, text, loss in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if part == 0:
                    done += [held] if held else []
                    held = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                raw = text.encode()
                for role, said in read_turns(raw):
                    held[1] += 1
                    held[2].update(role + b"\n" + said + b"\n")
                for begin, end in zip(loss[::2], loss[1::2]):
                    said = unescape(raw[begin:end])
                    held[3] += len(said.decode())
                    held[4].update(said)
                held[5] += len(text)
            yield rows(done, batch.schema.field(0).type)
        if held:
            yield rows([held], batch.schema.field(0).type)

    def rows(done, kind):
        columns = list(zip(*((k, n, a.hexdigest(), c, b.hexdigest(), f) for k, n, a, c, b, f in done))) or [()] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))], names)

    schema = f"`{id_col}` {formatted.schema[id_col].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(id_col, "part", "text", "loss").mapInArrow(read, schema)
