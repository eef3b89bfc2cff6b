"""Packing of tokenized texts into training sequences as vector bin packing.

Every text asks for three things at once: tokens, one segment, and loss-bearing
tokens (those after its prompt).  A sequence takes, again and again, the text whose
demand has the largest dot product with what the sequence still has room for; the
last gap is filled by cutting a text.  Tasks pack their own texts from a bounded pool,
so nothing is shuffled and only a task's last sequence can stay short.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections import namedtuple
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Piece = namedtuple("Piece", "key start ids loss_from total")  # ids: little-endian unsigned 32-bit
LINE_END = b"\xff" * 4  # no token has this id


class Memory:
    """Values by key, computed for many new keys at once; keys not asked for lately are forgotten."""

    def __init__(self, compute, limit: int):
        self.compute, self.limit, self.recent, self.older = compute, limit, {}, {}

    def __call__(self, keys: list) -> list:
        """The values of ``keys``, which are all different, in their order."""
        if len(self.recent) > self.limit:
            self.recent, self.older = {}, self.recent
        values = list(map(self.recent.get, keys))
        missing = [i for i, v in enumerate(values) if v is None]
        for i in missing:
            values[i] = self.older.get(keys[i])
        new = [i for i in missing if values[i] is None]
        for i, value in zip(new, self.compute([keys[i] for i in new])):
            values[i] = value
        self.recent.update((keys[i], values[i]) for i in missing)
        return values


def part_tokenizer(definition: str) -> tuple[regex.Pattern, str] | None:
    """How a tokenizer cuts lines of lower-case words into parts and line ends, and the definition that encodes such a part.

    A part gets the same ids whatever stands around it.  None if the tokenizer does not
    lower its texts, changes them in another way, cuts them by a pattern with groups,
    or does more to a part than to write its bytes as letters.
    """
    about = json.loads(definition)
    change, cutter = about.get("normalizer") or {}, about.get("pre_tokenizer") or {}
    changes, steps = change.get("normalizers", [change]), cutter.get("pretokenizers", [cutter])
    kinds = {c.get("type") if c.get("type") != "Replace" else c["pattern"].get("Regex") for c in changes}
    cuts = steps[0].get("pattern", {}).get("Regex")
    if "Lowercase" not in kinds or kinds - {"Lowercase", "NFC", r"\s+"} or not cuts or "(" in cuts or steps[0].get("behavior") != "Removed" or not steps[0].get("invert"):
        return None
    if [(s.get("type"), s.get("add_prefix_space"), s.get("use_regex")) for s in steps[1:]] != [("ByteLevel", False, False)]:
        return None
    return regex.compile(rf"{cuts}|\n"), json.dumps(about | {"normalizer": None, "pre_tokenizer": steps[1]})


@lru_cache(maxsize=256)
def _packed(n: int):
    """A function that writes ``n`` ids as bytes."""
    return struct.Struct(f"<{n}I").pack


class TextTokens:
    """Token ids of texts, remembered by word and by part of a word.

    Right for tokenizers that split at white space and drop it, so that a text's ids
    are those of its words in a row.  The new words of all given texts are cut in one
    go; the whole tokenizer sees only words with special tokens or unusual characters.
    """

    plain = re.compile(r"[!-~\u00C0-\u00FF]+")  # characters that NFC leaves as they are

    def __init__(self, definition: str, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, found = Tokenizer.from_str(definition), part_tokenizer(definition)
        self.added = [t["content"].lower() for t in json.loads(definition).get("added_tokens", [])]
        self.words = Memory(self._cut_words if found else self._whole_words, limit)
        if found:
            self.cuts, part = found[0], Tokenizer.from_str(found[1])
            letters = map(chr, (*range(0x21, 0x7F), *range(0xC0, 0x100)))
            self.as_bytes = str.maketrans({c: part.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})
            self.model, self.parts = part.model, Memory(self._part_ids, limit)

    def _whole_words(self, words: list[bytes]) -> Iterator[bytes]:
        for i in range(0, len(words), 10_000):
            for found in self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words[i : i + 10_000]], add_special_tokens=False):
                yield _packed(len(found.ids))(*found.ids)

    def _part_ids(self, parts: list[str]) -> Iterator[bytes]:
        tokenize, as_bytes = self.model.tokenize, self.as_bytes
        for part in parts:
            ids = [t.id for t in tokenize(part if part.isascii() else part.translate(as_bytes))]
            yield _packed(len(ids))(*ids) if part != "\n" else LINE_END

    def _cut_words(self, words: list[bytes]) -> list[bytes]:
        texts = b"\n".join(words).decode("utf-8", "replace").split("\n")
        simple = [self.plain.fullmatch(t) is not None for t in texts]
        lower = "\n".join(compress(texts, simple)).lower()
        if any(t in lower for t in self.added):
            simple = [s and not any(t in w.lower() for t in self.added) for s, w in zip(simple, texts)]
            lower = "\n".join(compress(texts, simple)).lower()
        whole = self._whole_words([w for w, s in zip(words, simple) if not s])
        found = self.cuts.findall(lower + "\n")
        parts = list(set(found))
        known = dict(zip(parts, self.parts(parts)))
        ids = b"".join(map(known.__getitem__, found))
        ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == 0xFFFFFFFF)).tolist()
        cut = [ids[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]
        if all(simple):
            return cut
        cut = iter(cut)
        return [next(cut if s else whole) for s, _ in zip(simple, words)]

    def __call__(self, texts: list[bytes | None]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array([t or b"" for t in texts], pa.binary()).view(pa.string()))
        coded = split.flatten().dictionary_encode()
        different = coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self.words(different), pa.large_binary()).take(coded.indices)
        _, ends, joined = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), joined]).to_pylist()


@lru_cache(maxsize=1)
def text_tokens(definition: str) -> TextTokens:
    """The tokens a Python worker remembers from one task to the next."""
    return TextTokens(definition)


def _loss(start, end, loss_from):
    return np.maximum(0, end - np.maximum(start, loss_from))


def fill_sequences(pieces: list[Piece], limits: tuple[int, int, int], keep: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences within ``limits`` on tokens, segments and loss-bearing tokens, and the pieces left over.

    Stops when at most ``keep`` pieces are left, before a sequence would stay short for lack of choice.
    """
    pieces = list(pieces)
    size = np.array([len(p.ids) // 4 for p in pieces])
    demand = np.stack([size, np.ones_like(size), [_loss(p.start, p.start + n, p.loss_from) for p, n in zip(pieces, size)]], axis=1).astype(float)
    demand = np.asfortranarray(demand)  # each kind of demand in one run of memory
    tokens, counts, losses = demand.T
    waiting = np.ones(len(pieces), bool)
    scale = 1 / np.square(np.array(limits, float))
    done = []
    while (left := np.count_nonzero(waiting)) > keep:
        room, chosen = np.array(limits, float), []
        while left and room.min() > 0:
            fits = waiting & (tokens <= room[0]) & (counts <= room[1]) & (losses <= room[2])
            value = np.where(fits, demand @ (scale * room), -1)
            best = int(value.argmax())
            if value[best] < 0 or room[1] == 1:
                longest = int(np.where(waiting, tokens, -1).argmax())
            if value[best] < 0 or room[1] == 1 and demand[longest, 0] > room[0]:
                piece = pieces[longest]
                take = int(min(room[0], max(0, piece.loss_from - piece.start) + room[2], demand[longest, 0]))
                chosen.append(piece._replace(ids=piece.ids[: 4 * take]))
                rest = pieces[longest] = piece._replace(start=piece.start + take, ids=piece.ids[4 * take :])
                n = len(rest.ids) // 4
                room -= (take, 1, _loss(piece.start, piece.start + take, piece.loss_from))
                demand[longest] = (n, 1, _loss(rest.start, rest.start + n, rest.loss_from))
                if not n:
                    waiting[longest], left = False, left - 1
            else:
                chosen.append(pieces[best])
                room -= demand[best]
                waiting[best], left = False, left - 1
        done.append(chosen)
    return done, [pieces[i] for i in np.flatnonzero(waiting)]


def split_short(sequence: list[Piece], capacity: int) -> list[list[Piece]]:
    """A sequence that is not full, as sequences whose lengths are powers of two and need no padding."""
    total = sum(len(p.ids) // 4 for p in sequence)
    if total == capacity:
        return [sequence]
    parts, sequence = [], sequence[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        parts.append([])
        while room:
            piece = sequence.pop()
            n = len(piece.ids) // 4
            if n > room:
                sequence.append(piece._replace(start=piece.start + room, ids=piece.ids[4 * room :]))
                piece, n = piece._replace(ids=piece.ids[: 4 * room]), room
            parts[-1].append(piece)
            room -= n
    return parts


def pack_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None, *, end_id: int = 2, capacity: int = 4096, segments: int = 256, loss_tokens: int | None = None, pool: int = 2048) -> DataFrame:
    """Pack texts into sequences of at most ``capacity`` tokens, ``segments`` texts and ``loss_tokens`` tokens with loss.

    ``tokenizer`` is the path of a tokenizer definition on the driver; it must be one
    that drops white space.  A text's ids are those of its prompt, of itself and
    ``end_id``; the prompt bears no loss.  Texts may be cut; every id lies in exactly one piece.  A sequence that
    cannot be filled is split at powers of two, which batches take without padding.

    Returns one row per piece: the id, ``start`` (the text's ids before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end),
    ``sequence_id`` and ``offset`` in the sequence.  Null texts and prompts are empty:
    such a text is its end alone.  Rows with equal ids are packed one by one.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    limits = (capacity, segments, loss_tokens or capacity)
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), (F.col(prompt_col) if prompt_col else F.lit("")).alias("prompt"))

    def pack(batches):
        encode, number, waiting, kind = text_tokens(definition.value), TaskContext.get().partitionId() << 32, [], None
        columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def batch_of(sequences):
            nonlocal number
            out = []
            for sequence in sequences:
                at = 0
                for p in sequence:
                    out.append((p.key, p.start, len(p.ids) // 4, p.ids, p.total, number, at))
                    at += len(p.ids) // 4
                number += 1
            values = list(zip(*out)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))], columns)

        for whole in batches:
            kind = whole.schema.field(0).type
            for at in range(0, whole.num_rows, 512):
                batch, full = whole.slice(at, 512), []
                prompts, texts = (encode(batch.column(i).cast(pa.binary()).to_pylist()) for i in (2, 1))
                for key, prompt, text in zip(batch.column(0).to_pylist(), prompts, texts):
                    ids = prompt + text + end
                    total, loss_from, start = len(ids) // 4, len(prompt) // 4, 0
                    while total - start >= capacity and limits[2] >= capacity:
                        full.append([Piece(key, start, ids[4 * start : 4 * (start + capacity)], loss_from, total)])
                        start += capacity
                    if start < total:
                        waiting.append(Piece(key, start, ids[4 * start :], loss_from, total))
                if len(waiting) > pool:
                    filled, waiting = fill_sequences(waiting, limits, pool // 2)
                    full += filled
                yield batch_of(full)
        if waiting:
            filled, _ = fill_sequences(waiting, limits, 0)
            yield batch_of([part for sequence in filled for part in split_short(sequence, capacity)])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
