"""Phrases, whitened vectors and whole-document packing against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gasledger.llm import complement_packing, jobs, phrases, whitening

#: ``rank`` and ``piece`` clash with columns that the operators add.
SCHEMA = "doc_id long, text string, lang string, rank string, piece string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: few words, so that phrases repeat, with marks, NULLs and odd characters."""
    draw = random.Random(5)
    words = ["new", "york", "New York", "a", "a a a", "b.", "ÉTÉ", "c,d", "tab\tbed", "x\x00y", "line\nend", "été"]
    texts = [None, "", " \t\n", "...", "word", "z" * 3000, " " * 3000]
    texts += [" ".join(draw.choices(words, k=draw.choice([3, 40, 2000]))) for _ in range(60)]
    made = [(i, t, draw.choice(["en", "fr", None]), "r", "p") for i, t in enumerate(texts)]
    return made + made[-3:]


def plain_collocations(rows, times, longest, top):
    """What ``phrases.collocations`` returns, by counting every phrase in a loop."""
    counts, totals, out = defaultdict(Counter), Counter(), set()
    for _, text, lang, *_ in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= times}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p))
                   for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        best = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("block, counters", [(phrases.BLOCK, phrases.COUNTERS), (500, 500)])
def test_collocations(spark, rows, monkeypatch, block, counters):
    """Also with small blocks and summaries, which have to drop what is rare."""
    monkeypatch.setattr(phrases, "BLOCK", block)
    monkeypatch.setattr(phrases, "COUNTERS", counters)
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), times=12, top=25)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 25
    assert set(got) == plain_collocations(rows, 12, 5, 25)


def test_one_block_spells_a_phrase_out(spark, monkeypatch):
    """The rows that hold phrases do not grow with the number of blocks that have them."""
    frame, made = type(spark.range(1)), []
    plain = frame.mapInArrow

    def noted(self, *args, **kwargs):
        made.append(plain(self, *args, **kwargs))
        return made[-1]

    monkeypatch.setattr(frame, "mapInArrow", noted)
    # Made-up texts: ten words that all have, and one of their own.
    rows = [(i, "a b c d e f g h i j. " * 9 + f"own{i}", "en", "", "") for i in range(24)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(12, "doc_id")
    found = phrases.frequent_phrases(docs, times=100)
    assert {r["count"] for r in found.filter("phrase is not null").collect()} == {24 * 9}
    spelled = sum(df.filter("phrase is not null").count() for df in made if "phrase" in df.columns)
    assert spelled == found.filter("phrase is not null").count() == 10 + 9 + 8 + 7 + 6


def test_texts_come_in_other_blocks_each_time(spark, rows):
    share = F.udf(lambda: os.urandom(1)[0], "int").asNondeterministic()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("share", share()).repartition(5, "share")
    got = [tuple(r) for r in phrases.collocations(docs, times=12, top=25).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_collocations(rows, 12, 5, 25)


def test_no_phrases(spark):
    for rows in ([], [(1, None, None, "", "")]):
        assert phrases.collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0


@given(st.lists(st.lists(st.integers(0, 30), max_size=60), max_size=20), st.integers(1, 12))
@settings(deadline=None)
def test_summary_keeps_all_that_is_frequent(batches, times):
    exact = Counter(h for batch in batches for h in batch)
    summary = phrases.Summary(exact.total() // times + 1)
    for batch in batches:
        hashes, counts = np.unique(np.array(batch, np.uint64), return_counts=True)
        summary.add(hashes, counts)
    assert {h for h, n in exact.items() if n >= times} <= set(summary.at_least(times).tolist())
    assert len(summary.hashes) <= summary.size


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(deadline=None)
def test_plan_uses_each_piece_once(lengths):
    counts = np.bincount(lengths, minlength=21)
    patterns = complement_packing.plan(counts)
    assert all(times > 0 and sum(pattern) <= 20 for times, pattern in patterns)
    used = Counter()
    for times, pattern in patterns:
        for length in pattern:
            used[length] += times
    assert used == Counter(lengths)
    # Only one sequence can be half empty.
    assert sum(times for times, pattern in patterns if sum(pattern) <= 10) <= 1


def test_plan_fills_gaps_exactly():
    counts = np.bincount([60, 40, 70, 20, 10, 50, 30, 15, 5], minlength=101)
    assert sorted(sum(pattern) for _, pattern in complement_packing.plan(counts)) == [100, 100, 100]


def test_whole_documents_in_sequences(spark, rows):
    odd = [*rows, (900, "<|endoftext|> it's 12 new words", "en", "", ""), (901, " " * 300_000 + "x", "en", "", "")]
    docs = spark.createDataFrame(odd, SCHEMA).repartition(5)
    pieces = complement_packing.pack_whole(docs, tokens=64).collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], complement_packing.TOKENIZER)).encode
    want = Counter()
    for key, text, *_ in odd:
        want[key, np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()] += 1
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] and (p["length"] == 64 or p["piece"] == 0)
        texts[p["doc_id"]].append((p["start"], p["ids"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for key, whole in want:
        copies = want[key, whole]
        parts = sorted(texts[key])
        assert len(parts) % copies == 0 and b"".join(ids for _, ids in parts[::copies]) == whole
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    total = sum(p["length"] for p in pieces)
    assert len(sequences) <= total / 64 + 2


def test_nothing_to_pack(spark):
    assert complement_packing.pack_whole(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whitening(spark):
    """Against the eigenvectors of the whole covariance matrix; the vectors are made up."""
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    x = np.round((rng.normal(size=(900, 40)) * np.geomspace(30, 1, 40)) @ turn * 50) + 1_000_000
    odd = [None, [], [None, 1.0], [float("nan")] * 40, [float("inf")] * 40, [1.0, 2.0], [3.0, 2.0], [2.0, 2.0]]
    rows = [(i, v.tolist(), "s") for i, v in enumerate(x)] + [(1000 + i, v, "s") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string").repartition(7)
    models = whitening.fit(vectors, components=10)
    assert set(models) == {40, 2} and models[2].variances.shape == (1,)
    model = models[40]
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.sums() == x.sum(axis=0).astype(int).tolist()
    np.testing.assert_allclose(model.variances, values[::-1][:10], rtol=1e-10)
    np.testing.assert_allclose(np.abs((model.axes * axes[:, ::-1][:, :10]).sum(axis=0)), 1, rtol=1e-10)
    assert abs(model.total / values.sum() - 1) < 1e-10 and model.identity_error < 1e-10
    white = {r["vec_id"]: r["w"] for r in vectors.select(
        "vec_id", whitening.whitened(vectors["embedding"], models).alias("w")).collect()}
    got = np.array([white[i] for i in range(900)])
    np.testing.assert_allclose(got.T @ got / 900, np.eye(10), atol=1e-10)
    assert white[1000] is None and white[1002] is None and len(white[1005]) == 1


def test_equal_vectors_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    equal = spark.createDataFrame([(i, [0.1, 0.2, 0.3]) for i in range(5)], schema)
    assert whitening.fit(equal)[3].variances.size == 0
    assert whitening.fit(spark.createDataFrame([], schema)) == {}


def test_whitened_vectors_job(spark, odd_dir):
    """The exact distance from the mean, and one row per vector and component."""
    rows = jobs.whitened_vectors(spark, odd_dir).collect()
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    x = {r["vec_id"]: [int(np.floor(64 * np.float64(c))) + 1_000_000 for c in r["embedding"]]
         for r in table if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()}
    sums = [sum(column) for column in zip(*x.values(), strict=True)]
    assert len(rows) == 32 * len(x)
    for row in rows[::97]:
        assert row["deviation"] == sum((len(x) * v - s) ** 2 for v, s in zip(x[row["vec_id"]], sums, strict=True))
        assert row["n"] == len(x) and row["identity_error"] < 1e-4
