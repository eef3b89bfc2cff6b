"""Hidden Markov language model trained and applied with Spark.

Every word belongs to a symbol: a frequent word is a symbol of its own, all
others share a fixed number of symbols by the hash of their last bytes.  A text
is a walk through hidden states; a state emits a symbol, and the symbol emits one
of its words in proportion to the smoothed corpus counts.  The probability of a
text is therefore the unigram probability of its words times the ratio between
the hidden Markov and the unigram probability of its symbols.

Baum-Welch runs on blocks of the training texts in turn.  The expected counts of a
block are summed across partitions and replace that block's earlier ones, and each
update uses the latest counts of all blocks, so every training text contributes.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolab.llm.common import ascii_words, saved

END = b""  # follows the last word of every text; no word is empty
TAILS = 1024  # symbols shared by the less frequent words
ALPHA = 0.1  # added to every count
WINDOW = 256  # training walks restart after so many tokens


def _tail(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % TAILS


class _Slots(dict):
    """Word to its place among the frequent words, else ``size`` plus its tail symbol; bounded memory."""

    def __init__(self, words: list[bytes], limit: int = 1 << 20):
        super().__init__((w, i) for i, w in enumerate(words))
        self.size, self.limit = len(words), limit

    def __missing__(self, word: bytes) -> int:
        slot = self.size + _tail(word)
        if len(self) < self.limit:
            self[word] = slot
        return slot


def word_counts(texts: DataFrame) -> DataFrame:
    """Counts of every word and of the end mark over ``texts(text)``: word binary, n long."""

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(ascii_words(text))
            seen[END] += batch.num_rows
            if len(seen) > 1_000_000:
                yield rows(seen)
                seen = Counter()
        if seen:
            yield rows(seen)

    def rows(seen):
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, limit: int) -> tuple[list[bytes], np.ndarray]:
    """The ``limit`` most frequent words, ties by their bytes."""
    top = counts.orderBy(F.desc("n"), "word").limit(limit).toArrow()
    return top["word"].to_pylist(), top["n"].to_numpy().astype(float)


def _symbol_shares(counts: DataFrame, words: list[bytes], n: np.ndarray, own: int) -> tuple[float, int, int, np.ndarray]:
    """Smoothing denominator, tokens, distinct words, and the unigram share of every symbol.

    Each tail symbol also holds one unseen word, so that a state's emissions sum to one.
    """
    tail = F.crc32(F.expr("substring(word, -3, 3)")) % TAILS
    sums = counts.groupBy(tail.alias("tail")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    tokens, distinct = sum(r["n"] for r in sums), sum(r["v"] for r in sums)
    total = tokens + ALPHA * (distinct + 1)
    shares = np.full(own + TAILS, ALPHA / total)
    for r in sums:
        shares[own + r["tail"]] += (r["n"] + ALPHA * r["v"]) / total
    for i, word in enumerate(words[:own]):
        shares[i] = (n[i] + ALPHA) / total
        shares[own + _tail(word)] -= shares[i]
    return total, tokens, distinct, np.maximum(shares, ALPHA / total)


def _encode(texts: DataFrame, words, n, own: int, total: float) -> DataFrame:
    """Each text as its symbols, with the summed unigram logs of its frequent words and its other words."""
    logs = np.concatenate([np.log10((n + ALPHA) / total), np.zeros(TAILS)])
    symbols = np.concatenate([np.arange(min(own, len(words))), [own + _tail(w) for w in words[own:]], own + np.arange(TAILS)]).astype(np.uint16)
    shipped = texts.sparkSession.sparkContext.broadcast((words, logs, symbols))

    def encode(batches):
        words, logs, symbols = shipped.value
        slots, size = _Slots(words), len(words)
        for batch in batches:
            out: list = [[], [], [], [], []]
            for text in batch.column(2).cast(pa.binary()).to_pylist():
                tokens = ascii_words(text)
                tokens.append(END)
                at = np.fromiter(map(slots.__getitem__, tokens), np.int64, len(tokens))
                rare = np.flatnonzero(at >= size)
                for column, value in zip(out, (len(tokens), len(tokens) - len(rare), float(logs[at].sum()), symbols[at].tobytes(), [tokens[i] for i in rare])):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, out, kinds)], names)

    names = ["id", "learn", "n_tokens", "n_frequent", "base", "symbols", "rare"]
    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "learn", "text").mapInArrow(encode, f"id {kind}, learn boolean, n_tokens long, n_frequent long, base double, symbols binary, rare array<binary>")


def _walk_order(walks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Walks laid end to end, longest first: their tokens, starts, order and how many reach each step."""
    sizes = np.array([len(w) for w in walks])
    order = np.argsort(-sizes, kind="stable")
    flat = np.concatenate([walks[i] for i in order])
    sizes = sizes[order]
    alive = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
    return flat, np.cumsum(sizes) - sizes, order, alive


def log_likelihoods(walks: list[np.ndarray], first: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Scaled forward recursion: log10 probability of each symbol sequence, for all of them at once.

    ``first`` (K), ``move`` (K, K) and ``emit`` (symbols, K) are the model's probabilities.
    """
    flat, starts, order, alive = _walk_order(walks)
    total = np.zeros(len(walks))
    state = np.repeat(first[None], len(walks), axis=0)
    for step, n in enumerate(alive):
        state = (state[:n] @ move if step else state) * emit[flat[starts[:n] + step]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state /= scale[:, None]
    out = np.empty(len(walks))
    out[order] = total
    return out


def expected_counts(walks: list[np.ndarray], first, move, emit) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward: expected first states (K), moves (K, K) and emissions (symbols, K) of all walks."""
    flat, starts, _, alive = _walk_order(walks)
    alphas, scales, state = [], [], np.repeat(first[None], len(walks), axis=0)
    for step, n in enumerate(alive):
        state = (state[:n] @ move if step else state) * emit[flat[starts[:n] + step]]
        scale = state.sum(axis=1, keepdims=True)
        state = state / scale
        alphas.append(state)
        scales.append(scale)
    moves, later = np.zeros_like(move), np.ones_like(state)
    for step in range(len(alive) - 1, -1, -1):
        n, before = alive[step], alphas[step]
        if len(later) < n:  # walks that end here
            later = np.concatenate([later, np.ones((n - len(later), len(first)), later.dtype)])
        alphas[step] = before * later
        if step:
            ahead = emit[flat[starts[:n] + step]] * later / scales[step]
            moves += alphas[step - 1][:n].T @ ahead
            later = ahead @ move.T
    seen = np.concatenate([flat[starts[:n] + step] for step, n in enumerate(alive)])
    shares = np.concatenate(alphas)
    emitted = np.stack([np.bincount(seen, shares[:, k], len(emit)) for k in range(len(first))], axis=1)
    return alphas[0].sum(axis=0, dtype=float), moves * move, emitted


def _grouped(batches, column: int, size: int):
    """Symbol sequences of a stream of batches in lists of about ``size`` tokens, with their batch rows."""
    for batch in batches:
        walks, rows, held = [], [], 0
        for row, value in enumerate(batch.column(column).to_pylist()):
            walks.append(np.frombuffer(value, np.uint16))
            rows.append(row)
            held += len(walks[-1])
            if held >= size:
                yield batch, rows, walks
                walks, rows, held = [], [], 0
        if walks:
            yield batch, rows, walks


def train(encoded: DataFrame, shares: np.ndarray, states: int, blocks: int, sweeps: int, seed: int = 7):
    """Baum-Welch over the rows marked ``learn``; returns first, move and emit probabilities."""
    rng = np.random.default_rng(seed)
    size = len(shares)
    first = np.full(states, 1 / states)
    move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    emit = shares[:, None] * rng.gamma(2.0, size=(size, states))
    emit /= emit.sum(axis=0)
    names = [f"s{k}" for k in range(states)]
    kept: dict[int, np.ndarray] = {}
    for turn in range(blocks * sweeps):
        model = tuple(x.astype(np.float32) for x in (first, move, emit))

        def expect(batches, model=model):
            total = np.zeros((size + states + 1, states))
            for _, _, walks in _grouped(batches, 0, 1 << 19):
                cut = [w[i : i + WINDOW] for w in walks for i in range(0, len(w), WINDOW)]
                begun, moved, emitted = expected_counts(cut, *model)
                total[:size] += emitted
                total[size:-1] += moved
                total[-1] += begun
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(total[some, k]) for k in range(states))], ["row", *names])

        block = encoded.where(F.col("learn") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == turn % blocks)).select("symbols")
        sums = block.mapInArrow(expect, "row long, " + ", ".join(f"{x} double" for x in names)).groupBy("row").agg(*(F.sum(x).alias(x) for x in names)).toArrow()
        counts = np.zeros((size + states + 1, states))
        counts[sums["row"].to_numpy()] = np.stack([sums[x].to_numpy() for x in names], axis=1) if sums.num_rows else 0
        kept[turn % blocks] = counts
        counts = sum(kept.values())
        emit = counts[:size] + 100 * shares[:, None]
        emit /= emit.sum(axis=0)
        move = counts[size:-1] + 1 / states
        move /= move.sum(axis=1, keepdims=True)
        first = counts[-1] + 1 / states
        first /= first.sum()
    return first, move, emit


def score_texts(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text", *, frequent: int = 131072, own: int = 8192, states: int = 16, blocks: int = 4, sweeps: int = 2) -> DataFrame:
    """Log10 probability of every text under a hidden Markov model trained on the rows where ``learn`` holds.

    ``frequent`` bounds the words whose counts go to every task; the counts of all
    other words are joined.  ``own`` words (at most 64,511) have a symbol of their own.

    Returns one row per input row: the id, ``learned``, ``n_tokens`` (words and the
    end mark), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed unigram log10 probability) and ``score``.  A null text counts as empty:
    its only token is the end mark.  A null ``learn`` is false.  Rows that share an
    id are scored one by one.  Without training rows every score is finite and equal for
    texts of equal symbols.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    counts = saved(word_counts(texts.where("learn")), "word-counts")
    words, n = _frequent(counts, frequent)
    own = min(own, len(words))
    total, tokens, _, shares = _symbol_shares(counts, words, n, own)
    encoded = saved(_encode(texts, words, n, own, total).withColumn("row", F.monotonically_increasing_id()), "symbols")
    model = train(encoded, shares, states, blocks, sweeps)
    ratio = model[2] / shares[:, None]

    def forward(batches):
        for batch, rows, walks in _grouped(batches, 6, 1 << 22):
            gained = log_likelihoods(walks, model[0], model[1], ratio)
            kept = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*(kept.column(i) for i in range(6)), pa.array(gained)], ["row", "id", "learn", "n_tokens", "n_frequent", "base", "gain"])

    kind = texts.schema["id"].dataType.simpleString()
    scored = encoded.select("row", "id", "learn", "n_tokens", "n_frequent", "base", "symbols").mapInArrow(forward, f"row long, id {kind}, learn boolean, n_tokens long, n_frequent long, base double, gain double")
    rare = encoded.select("row", F.explode("rare").alias("word"))
    joined = rare.join(counts, "word", "left").groupBy("row").agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + ALPHA) / total)).alias("rare_base"), F.count("n").alias("rare_known"))
    out = scored.join(joined, "row", "left")
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return out.select(
        F.col("id").alias(id_col), F.col("learn").alias("learned"), "n_tokens", (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"),
    )
