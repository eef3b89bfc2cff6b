"""SimHash near-duplicate groups by multi-index hashing.

A fingerprint is cut into segments.  Two fingerprints within the allowed distance
agree in at least one segment up to that segment's share of the distance, so every
fingerprint enumerates a small Hamming ball around each of its segments and meets
the others in the tables of exact segment values.  Complete distances are verified
before a link is kept.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolab.llm.common import ascii_words, saved, task_count
from rotolab.llm.components import connected_components

SEED = 42


def fingerprint(words: list[bytes], shingle: int) -> int:
    """64-bit SimHash of the word shingles, as a signed integer; no words give 0."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle + 1)
    spans = list(zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()))
    ones = np.zeros(64, np.int64)
    for i in range(0, last, 65536):
        digests = b"".join([xxhash.xxh64_digest(text[a:b], SEED) for a, b in spans[i : i + 65536]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last).view(">i8")[0])


def fingerprints(texts: DataFrame, shingle: int) -> DataFrame:
    """``texts(id, text)`` with the fingerprint of every whole text: id, fp long."""

    def sign(batches):
        for batch in batches:
            marks = [fingerprint(ascii_words(t), shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["id", "fp"])

    return texts.select("id", "text").mapInArrow(sign, f"id {texts.schema['id'].dataType.simpleString()}, fp long")


def _segments(distance: int, count: int) -> list[tuple[int, int, int]]:
    """Shift, width and radius of each segment; the radii plus one each sum to the distance plus one."""
    count = min(count, distance + 1)
    bounds = [64 * i // count for i in range(count + 1)]
    share = [(distance + 1) // count + (i < (distance + 1) % count) - 1 for i in range(count)]
    return [(a, b - a, r) for a, b, r in zip(bounds, bounds[1:], share)]


def _meetings(prints: DataFrame, distance: int, count: int) -> DataFrame:
    """A row for every segment value a fingerprint looks up, and for its own one (``own``)."""
    def ball(segment: int, shift: int, width: int, radius: int):
        value = F.shiftrightunsigned("fp", shift).bitwiseAND((1 << width) - 1)
        flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        near = lambda flip: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(flip).alias("value"), (flip == 0).alias("own"))
        return F.transform(F.lit(flips).cast("array<long>"), near)

    ways = [ball(i, *x) for i, x in enumerate(_segments(distance, count))]
    return prints.select("fp", F.explode(F.concat(*ways)).alias("at")).select("fp", "at.*")


def _tree(marks: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a crowded segment value that are connected: one per new member."""
    links, left = [], np.unique(marks)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= distance
            found, left = left[near], left[~near]
            links += [(at, x) for x in found]
            queue += list(found)
    return links


def _link_runs(fp: np.ndarray, run: np.ndarray, own: np.ndarray, distance: int, crowd: int = 32) -> np.ndarray:
    """Verified links among rows that met at the same segment value; the value's own rows come first in a run."""
    begins = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    sizes = np.diff(np.r_[begins, len(run)])
    links = []
    for begin, size in zip(begins[sizes > crowd], sizes[sizes > crowd]):
        if own[begin]:
            links += _tree(fp[begin : begin + size], distance)
    rows = np.flatnonzero(np.repeat(sizes <= crowd, sizes) & own)
    room = np.repeat(begins + sizes, sizes)
    pairs = [np.array(links, np.uint64).reshape(-1, 2)]
    for step in range(1, crowd):
        rows = rows[rows + step < room[rows]]
        near = np.bitwise_count(fp[rows] ^ fp[rows + step]) <= distance
        pairs.append(np.stack([fp[rows[near]], fp[rows[near] + step]], axis=1))
    return np.concatenate(pairs)


def fingerprint_links(prints: DataFrame, distance: int, segments: int = 3) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``prints(fp)`` that connect all within ``distance`` bits.

    In a crowded segment value only the links that join a new member are returned,
    so the result grows with the fingerprints and not with their pairs.
    """

    def solve(batches):
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            values, kinds = held["value"].to_numpy(), held["segment"].to_numpy()
            whole = np.flatnonzero((values != values[-1]) | (kinds != kinds[-1]))
            if len(whole):  # the last value may go on in the next batch
                cut = int(whole[-1]) + 1
                yield linked(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None:
            yield linked(held)

    def linked(rows):
        values, kinds = rows["value"].to_numpy(), rows["segment"].to_numpy()
        run = np.cumsum(np.r_[0, (values[1:] != values[:-1]) | (kinds[1:] != kinds[:-1])])
        found = _link_runs(rows["fp"].to_numpy().view(np.uint64), run, rows["own"].to_numpy(zero_copy_only=False), distance)
        return pa.RecordBatch.from_arrays([pa.array(found[:, i].copy().view(np.int64)) for i in (0, 1)], ["a", "b"])

    met = _meetings(prints, distance, segments).repartition(task_count(prints.sparkSession), "segment", "value")
    return met.sortWithinPartitions("segment", "value", F.desc("own")).mapInArrow(solve, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle: int = 4, distance: int = 4, segments: int = 3) -> DataFrame:
    """Groups of texts whose SimHash fingerprints are linked by steps of at most ``distance`` bits.

    Words are cut at ASCII white space with A-Z in lower case; ``shingle`` words in a
    row are hashed with XXH64, repeats included.  Returns one row per input row: the
    id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of its
    group.  Null and blank texts have fingerprint zero and group like any other.
    More ``segments`` mean fewer lookups per text and longer lists to verify.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = saved(fingerprints(texts, shingle), "fingerprints")
    groups = connected_components(fingerprint_links(marks.select("fp").distinct(), distance, segments))
    firsts = marks.groupBy("fp").agg(F.min("id").alias("first")).join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "fp"))
    least = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = firsts.join(least, "component").select("fp", "component_id")
    return marks.join(named, "fp").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
