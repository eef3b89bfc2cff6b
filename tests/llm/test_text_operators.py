"""Text operators against brute-force versions, exact round trips and held-out rows, on small made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotolab.llm import chat, fingerprints, hidden_markov, language, linear, mixing, nearest, packing, passages, quality, simhash
from rotolab.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, score double, n_words string"  # the last two clash with results


def made_texts(n: int = 60, seed: int = 1) -> list[str | None]:
    """Made-up texts with shared passages, copies, a null, blanks, one word and a long one."""
    rng = random.Random(seed)
    words = [a + b for a, b in product(("ka", "lo", "mi", "ré", "TU"), ("na", "po", "xi", "be", "du", "sh"))]
    say = lambda k: " ".join(rng.choice(words) for _ in range(k))
    shared = say(40)
    texts = [say(rng.randrange(5, 60)) + (f"\n{shared} " + say(8) if i % 5 == 0 else "") for i in range(n)]
    return texts + [texts[0], texts[0] + " end", texts[3], None, "", " \t\n", "one", say(3000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 7 else None, 0.5, "x") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_forward_and_expected_counts_match_enumeration():
    rng = np.random.default_rng(3)
    first, move, emit = rng.dirichlet(np.ones(2)), rng.dirichlet(np.ones(2), 2), rng.dirichlet(np.ones(3), 2).T
    walks = [np.array([0, 2, 1, 1]), np.array([2]), np.array([1, 0])]
    begun, moved, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for walk, got in zip(walks, hidden_markov.log_likelihoods(walks, first, move, emit)):
        paths = list(product(range(2), repeat=len(walk)))
        chance = [first[p[0]] * np.prod([move[a, b] for a, b in zip(p, p[1:])]) * np.prod([emit[w, s] for w, s in zip(walk, p)]) for p in paths]
        assert got == pytest.approx(np.log10(sum(chance)))
        for p, c in zip(paths, np.array(chance) / sum(chance)):
            begun[p[0]] += c
            for a, b in zip(p, p[1:]):
                moved[a, b] += c
            for w, s in zip(walk, p):
                emitted[w, s] += c
    for got, want in zip(hidden_markov.expected_counts(walks, first, move, emit), (begun, moved, emitted)):
        assert np.allclose(got, want)


def test_text_scores_use_all_counts(docs, nothing):
    out = {r["doc_id"]: r for r in hidden_markov.score_texts(docs, F.col("doc_id") % 10 != 0, frequent=8, own=4, states=3).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("TU", "tu")) + [""] for i, t in enumerate(made_texts())}
    counts: dict[str, int] = {}
    for i, tokens in words.items():
        for w in tokens if i % 10 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, tokens in words.items():
        assert out[i]["base_score"] == pytest.approx(sum(np.log10((counts.get(w, 0) + 0.1) / total) for w in tokens))
        assert (out[i]["n_tokens"], out[i]["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
        assert np.isfinite(out[i]["score"]) and out[i]["train_tokens"] == sum(counts.values())
    assert hidden_markov.score_texts(nothing, F.lit(True)).count() == 0


def test_near_duplicates_match_brute_force(docs, nothing):
    out = {r["doc_id"]: r for r in simhash.near_duplicates(docs, distance=6).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in out.items()}
    group = {i: i for i in out}
    for _ in out:
        group = {i: min(group[j] for j in out if (prints[i] ^ prints[j]).bit_count() <= 6) for i in out}
    assert {i: r["component_id"] for i, r in out.items()} == group
    assert len({prints[i] for i, t in enumerate(made_texts()) if not (t or "").strip()}) == 1
    assert simhash.near_duplicates(nothing).count() == 0


def test_crowded_segment_keeps_every_link():
    marks = np.unique(np.random.default_rng(5).integers(0, 1 << 12, 300)).astype(np.uint64)
    links = simhash._link_runs(marks, np.zeros(len(marks), int), np.ones(len(marks), bool), 2)
    assert len(links) < len(marks) and all((int(a) ^ int(b)).bit_count() <= 2 for a, b in links)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 5), (3, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {1: 1, 3: 1}


@pytest.mark.parametrize("length, shortest", [(13, 7), (13, 3), (4, 4)])
def test_repeated_passages_match_brute_force(docs, length, shortest):
    out = {r["doc_id"]: r for r in passages.drop_repeated_passages(docs, length=length, shortest=shortest, filter_bits=1 << 20).collect()}
    first: dict[tuple, int] = {}
    for i, text in enumerate(made_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for j in range(len(words) - length + 1):
            if first.setdefault(tuple(words[j : j + length]), i) < i:
                gone |= set(range(j, j + length))
        assert (out[i]["n_words"], out[i]["n_removed"]) == (len(words), len(gone))
        assert (out[i]["text"] or "").split() == [w for j, w in enumerate(words) if j not in gone]
        assert (out[i]["text"] is None) == (text is None)


def test_passages_of_no_rows(nothing):
    assert passages.drop_repeated_passages(nothing).count() == 0


def test_sequences_respect_all_limits():
    rng = random.Random(2)
    pieces = []
    for i in range(300):
        n = rng.randrange(1, 90)
        pieces.append(packing.Piece(i, 0, np.full(n, i, "<u4").tobytes(), rng.randrange(0, n + 1), n))
    done, left = packing.fill_sequences(pieces, (100, 5, 60), 0)
    assert not left
    whole: dict[int, list] = {}
    for sequence in done:
        sizes = [len(p.ids) // 4 for p in sequence]
        assert sum(sizes) <= 100 and len(sizes) <= 5
        assert sum(packing._loss(p.start, p.start + n, p.loss_from) for p, n in zip(sequence, sizes)) <= 60
        for p, n in zip(sequence, sizes):
            whole.setdefault(p.key, []).append((p.start, n))
    for p in pieces:
        at = 0
        for start, n in sorted(whole[p.key]):
            assert start == at
            at += n
        assert at == p.total


def test_short_sequences_end_at_powers_of_two():
    parts = packing.split_short([packing.Piece(k, 0, bytes(4 * n), 0, n) for k, n in enumerate((30, 25, 22))], 100)
    assert [sum(len(p.ids) // 4 for p in part) for part in parts] == [64, 8, 4, 1]


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1), ("c", 100), (None, 5), ("z", 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    assert got == pytest.approx({"a": 24.5, "b": 3.0, "c": 73.5, None: 15.0, "z": 0.0})


def test_flight_keeps_words_and_documents():
    size = np.random.default_rng(1).integers(1, 500, 400).astype(float)
    out = mixing.fly(np.full(400, 0.3), size, np.random.default_rng(2))
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert out.sum() == pytest.approx(120) and out @ size == pytest.approx(0.3 * size.sum())


def test_mix_comes_near_its_targets(docs, nothing):
    rows = mixing.mix_sources(docs).toPandas()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert rows.set_index("doc_id")["copies"].sort_index().equals(again.set_index("doc_id")["copies"].sort_index())
    taken = (rows["size"] * rows["copies"]).groupby(rows["source"].fillna("-")).sum()
    target = rows.groupby(rows["source"].fillna("-"))["target"].first()
    assert rows["copies"].between(0, 3).all() and (abs(taken - target) < 0.1 * target + 60).sum() >= 3
    assert mixing.mix_sources(nothing).count() == 0


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 6)]) for i in range(200)] + [(200, [1.0] * 6), (201, [1.0] * 6)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, []), (304, [1.0, 2.0]), (305, [2.0, 2.0])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest.top_matches(data, F.col("vec_id") % 4 == 0, 3, pivots=5).collect()}
    want = {(304, 1): (305, 6.0)}
    for i, x in rows[::4]:
        best = sorted((-float(np.dot(x, y)), j) for j, y in rows if j != i)[:3]
        want |= {(i, k + 1): (j, -s) for k, (s, j) in enumerate(best)}
    assert got == want
    assert nearest.top_matches(data.limit(0), F.lit(True), 3).count() == 0


def test_chat_reads_back_as_it_was(spark):
    # Made-up turns whose texts and roles hold the template's own marks.
    said = ["<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "a<", "|", "é\\n\n", None, ""]
    roles = ["user", "assistant", "a\nb\\n", None, "assistant", "<|im_start|>", "user"]
    rows = [(1, k, r, t) for k, (r, t) in enumerate(zip(roles, said))] + [(2, None, "assistant", "x"), (2, 0, "assistant", "x"), (2, 0, "assistant", "x")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    by_id = {r["conv_id"]: r for r in made}
    assert chat.read_turns(by_id[1]["text"].encode()) == [((r or "").encode(), (t or "").encode()) for r, t in zip(roles, said)]
    raw, spans = by_id[1]["text"].encode(), by_id[1]["loss"]
    assert [chat.unescape(raw[a:b]) for a, b in zip(spans[::2], spans[1::2])] == [said[1].encode(), said[4].encode()]
    assert len(chat.read_turns(by_id[2]["text"].encode())) == 3


def test_languages_on_held_out_rows(spark, nothing):
    # Made-up words that follow each language's usual endings.
    ends = {"de": ("ung", "keit", "sch"), "en": ("tion", "ing", "the"), "fr": ("eux", "ment", "que"), "es": ("ción", "ado", "los"), "eo": ("ojn", "ajn", "kaj")}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("bdfgklm") + rng.choice(ends[x]) for _ in range(30)), x) for i, x in enumerate(list(ends) * 30)]
    table = spark.createDataFrame(rows + [(900, None, "de"), (901, "12 ...", "en"), (902, "", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.predict_languages(table, F.col("doc_id") % 4 != 0).collect()}
    assert all(got[i]["lang_pred"] == x for i, _, x in rows) and all(got[i]["lang_pred"] == "und" for i in (900, 901, 902))
    assert language.predict_languages(nothing, F.lit(True)).count() == 0


def test_quality_follows_preferences(spark, nothing):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    texts = [(i, " ".join(word() for _ in range(40)) if i % 4 else " ".join(word().upper() + "!!" for _ in range(40))) for i in range(200)]
    table = spark.createDataFrame(texts + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(900, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.quality_scores(table, labels, F.col("doc_id") < 150).collect()}
    assert all(got[i]["predicted"] == int(i % 4 > 0) for i in range(200)) and got[900]["score"] == got[901]["score"]
    assert quality.keep_good(table, labels).where("doc_id < 900").count() == 150
    assert quality.quality_scores(table, labels.limit(0), F.lit(True)).where("score = 0.5").count() == 202


def test_quality_border_counts_all_labels(spark):
    # Made-up texts: the good ones hold ever more capitals, so the worst of them are rare.
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    texts = [(i, " ".join(word().upper() if rng.random() < i / 1500 else word() for _ in range(60)) if i % 4 else "!! " * 40 + word()) for i in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id long, quality int")
    kept = quality.keep_good(table, labels, sample=30)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(600) if i % 4]


def test_value_at_every_rank(spark):
    values = [0.5, -3.0, 0.5, 1e-9, 0.0, 7.25, 7.25, 1e6]
    table = spark.createDataFrame([(v,) for v in values], "value double")
    assert [quality.value_at(table, i) for i in range(len(values))] == sorted(values)


def test_preferences_recover_an_order():
    x = np.random.default_rng(1).normal(size=(400, 3))
    worth = x @ np.array([2.0, -1.0, 0.0])
    a, b = x[:200], x[200:]
    swap = (worth[:200] < worth[200:])[:, None]
    weights = linear.fit_preferences(np.where(swap, b, a), np.where(swap, a, b))
    assert weights[0] > 0 > weights[1] and abs(weights[2]) < 0.2 * weights[0]


def test_fingerprints_count_differences(spark):
    rng = random.Random(6)
    lines = [" ".join(rng.choice(("ab", "cd", "ef", "gh")) + str(rng.randrange(99)) for _ in range(9)) for _ in range(120)]
    pairs = [("\n".join(a), "\n".join(b)) for a, b in ((lines, lines), (lines, lines[3:]), (lines[:50], lines[40:]), (lines[:2], lines[60:]), (["x"], ["x", "x"]))]
    pairs += [(None, ""), (None, "x")]
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id int, a string, b string")
    found = table.select("id", *(fingerprints.piece_digests(F.col(c)).alias(c) for c in "ab"))
    found = found.withColumns({f"t{c}": fingerprints.lookup_table(F.col(c)) for c in "ab"})
    got = {r["id"]: r["near"] for r in found.select("id", fingerprints.likeness(*map(F.col, ("a", "b", "ta", "tb"))).alias("near")).collect()}
    for i, (a, b) in enumerate(pairs):
        a, b = ({x for x in (t or "").split("\n") if x} for t in (a, b))
        assert got[i] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_short_texts_share_their_unchanged_half(spark):
    # Made-up texts without line breaks, with and without punctuation, whose second half is replaced.
    rows = [("The first clause stays as it was, and so it is kept. ", "Then comes the old ending of it."), ("word " * 15, "and more words " * 5)]
    table = spark.createDataFrame([(a + b, a + b.upper()) for a, b in rows], "a string, b string")
    found = table.select(*(fingerprints.piece_digests(F.col(c)).alias(c) for c in "ab"))
    tables = (fingerprints.lookup_table(F.col(c)) for c in "ab")
    assert all(0 < r["near"] < 1 for r in found.select(fingerprints.likeness(F.col("a"), F.col("b"), *tables).alias("near")).collect())


def test_peeling_recovers_every_digest(spark):
    # Made-up lines; so many pairs of unrelated texts that some tables get stuck.
    rows = [(i, "\n".join(f"a{i} {k}" for k in range(90)), "\n".join(f"{'a' if k < 9 else 'b'}{i} {k}" for k in range(60))) for i in range(60)]
    table = spark.createDataFrame(rows, "id int, a string, b string").repartition(8)
    found = table.select("id", *(fingerprints.piece_digests(F.col(c)).alias(c) for c in "ab")).cache()
    tables = (fingerprints.lookup_table(F.col(c)) for c in "ab")
    for r in found.select("a", "b", fingerprints.differences(F.col("a"), F.col("b"), *tables).alias("apart")).collect():
        assert sorted(r["apart"]) == sorted(set(r["a"]) ^ set(r["b"])) and len(r["apart"]) == 81 + 51


def test_remembered_values_come_in_the_order_asked_for():
    asked = []

    def double(keys):
        asked.extend(keys)
        return [2 * k for k in keys]

    memory = packing.Memory(double, limit=3)
    assert memory([3, 1, 2, 5]) == [6, 2, 4, 10]
    assert memory([5, 7, 3]) == [10, 14, 6]  # some new, some from before the limit was passed
    assert memory([]) == [] and asked == [3, 1, 2, 5, 7]


def test_packed_ids_are_the_tokenizers(docs, nothing, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = {c: i + 3 for i, c in enumerate("abcdefghijklmnopqrstuvwxyzéTU")}
    tokenizer = Tokenizer(models.BPE(vocab=letters | {"na": 40}, merges=[("n", "a")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "letters.json"))
    rows = packing.pack_texts(docs, str(tmp_path / "letters.json"), capacity=64, pool=16).orderBy("doc_id", "start").collect()
    got: dict[int, bytes] = {}
    for r in rows:
        got[r["doc_id"]] = got.get(r["doc_id"], b"") + bytes(r["ids"])
    for i, text in enumerate(made_texts()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert zlib.crc32(got[i]) == zlib.crc32(ids)
    assert packing.pack_texts(nothing, str(tmp_path / "letters.json")).count() == 0


def test_remembered_parts_keep_the_ids(tmp_path):
    from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

    alphabet = {c: i for i, c in enumerate(sorted(pre_tokenizers.ByteLevel.alphabet()))}
    tokenizer = Tokenizer(models.BPE(vocab=alphabet | {"th": 300, "'s": 301}, merges=[("t", "h"), ("'", "s")]))
    tokenizer.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()])
    words = pre_tokenizers.Split(Regex(r"'s|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"), "removed", invert=True)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([words, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    tokenizer.add_special_tokens(["<|end|>"])
    assert packing.part_tokenizer(tokenizer.to_str())
    # Made-up texts: odd letters, white space and control strings in any order.
    bits = ["'s", "'S", "th", "T", "H", " ", "\n", "\x1c", "\x85", "\u2028", "e\u0301", "é", "É", "İ", "ß", "7", "²", "<|end|>", "<|END|>", "!", "'", "中"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(3000)]
    encode = packing.TextTokens(tokenizer.to_str(), limit=50)  # small, so that it forgets
    for at in range(0, len(texts), 100):
        for text, ids in zip(texts[at : at + 100], encode([t.encode() for t in texts[at : at + 100]])):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_matches_of_many_queries_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 40)
    monkeypatch.setattr(nearest, "QUERIES", 60)
    x = np.random.default_rng(6).integers(-50, 50, (500, 8)).astype(float)
    x[100:260] = x[100]  # a group of copies larger than a block
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest.top_matches(data, F.col("vec_id") % 2 == 0, 4, pivots=6).collect()}
    want = {}
    for i in range(0, 500, 2):
        scores = x @ x[i]
        best = [j for j in np.lexsort((np.arange(500), -scores)) if j != i][:4]
        want |= {(i, n): (j, scores[j]) for n, j in enumerate(best, 1)}
    assert got == want
