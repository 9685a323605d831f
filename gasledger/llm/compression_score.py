"""Scoring texts by prediction by partial matching (PPM) over bytes.

A trie of byte contexts counts which byte followed each context of up to
``ORDER`` bytes in the training texts. To predict a byte, the longest context
is asked first. If the byte never followed it, the model pays for an escape,
whose chance grows with the number of different bytes seen there, and asks the
next shorter context, from which the bytes that the longer one has already
ruled out are excluded. The sum over all bytes is the text's log probability.

All training texts are counted and every counted context is used. The trie is
cut into parts by the last bytes of the context, so that a part has all longer
contexts that end in them, and no task holds the whole trie. Texts that are
scored together ask each part once for the grams they contain. The
word-frequency score beside it is exact for any vocabulary: tasks hold the most
frequent words, and the rest is looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.text import quoted
from gasledger.llm.workers import frugal
from gasledger.session import stage

ORDER = 5
END = b"\xff"  # never part of a text
#: Bytes that are counted or scored at once.
CHUNK = 4_000_000
#: Bytes of text that look up their grams together.
GROUP = 16_000_000
#: Grams of up to so many bytes are few, and every part of the trie has them all.
SHORT = 3


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of all texts, it and the ``ORDER`` bytes before it as one
    number, and where each text begins. Words are joined by blanks."""
    start = bytes(ORDER)
    joined = [start + b" ".join(words) + END for words in texts]
    data = np.frombuffer(b"".join(joined), np.uint8).astype(np.uint64)
    keys = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        keys |= data[ORDER - back:-back] << np.uint64(8 * back)
    lengths = np.array([len(t) for t in joined])
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    # The bytes before a text's first one are padding and not predicted.
    real = np.ones(len(data), bool)
    real[(begins[:, None] + np.arange(ORDER)).ravel()] = False
    return keys[real[ORDER:]], begins - ORDER * np.arange(len(texts))


def chunks(texts: Iterator[str | None]) -> Iterator[list[list[bytes]]]:
    part, size = [], 0
    for text in texts:
        part.append(words_of(text))
        size += len(text or "")
        if size > CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


def masked(grams: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The different last ``length`` bytes of the grams, with their summed counts."""
    keys, place = np.unique(grams & np.uint64((1 << 8 * length) - 1), return_inverse=True)
    return keys, np.bincount(place, n, len(keys)).astype(np.int64)


def _dealt(group: int | None, grams: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """The grams as bytes, a row for each part of the trie that knows some of them."""
    ends = (grams >> np.uint64(8)) & np.uint64((1 << 8 * SHORT) - 1)
    part = ((ends * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    grams, n = grams[order], n[order]
    cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    rows = [(i, a, b) for i, (a, b) in enumerate(pairwise(cuts)) if a < b]
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _, _ in rows], pa.int32()), pa.array([group] * len(rows), pa.int64()),
         pa.array([grams[a:b].tobytes() for _, a, b in rows], pa.binary()),
         pa.array([n[a:b].tobytes() for _, a, b in rows], pa.binary())],
        names=["part", "group", "grams", "n"])


def _count_grams(parts: int):
    """Counts of the training texts' grams, added up over ``GROUP`` bytes."""
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def added() -> pa.RecordBatch:
            grams, n = (np.concatenate(x) for x in zip(*found, strict=True))
            return _dealt(None, *masked(grams, n, ORDER + 1), parts)

        for batch in batches:
            for part in chunks(batch["text"].to_pylist()):
                keys = grams(part)[0]
                place, different = pd.factorize(keys)
                found.append((different, np.bincount(place)))
                size += len(keys)
                if size > GROUP:
                    yield added()
                    found, size = [], 0
        if found:
            yield added()
    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """The rows one by one. Their values are not copied, as grams take many megabytes."""
    for batch in batches:
        for i in range(len(batch)):
            yield {name: column[i] for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def _values(binary: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(binary.as_buffer(), kind)


@frugal
def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the part of the trie whose counts the task reads."""
    found = [(row["part"].as_py(), _values(row["grams"], np.uint64), _values(row["n"], np.int64))
             for row in _rows(batches)]
    if found:
        grams, n = masked(*(np.concatenate([f[i] for f in found]) for i in (1, 2)), ORDER + 1)
        yield pa.RecordBatch.from_pylist([{
            "part": found[0][0], "group": None, "grams": grams.tobytes(), "n": n.tobytes()}], DEALT)


@frugal
def _short_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        keys, n = masked(_values(row["grams"], np.uint64), _values(row["n"], np.int64), SHORT)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)],
                                         names=["gram", "n"])


def _in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the texts by group, ``GROUP`` bytes or one text more in each."""
    first, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = size + np.cumsum(lengths)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first + (ends - lengths) // GROUP), *batch.columns],
            names=["group", *batch.schema.names])
        size = int(ends[-1]) if len(ends) else size


def _ask_grams(parts: int):
    """The different grams of each group of texts."""
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, found = None, []

        def asked() -> pa.RecordBatch:
            different = pd.unique(np.concatenate(found))
            return _dealt(group, different, np.zeros(len(different), np.uint8), parts)

        for batch in batches:
            numbers = batch["group"].to_numpy()
            for number in np.unique(numbers):
                if number != group and found:
                    yield asked()
                    found = []
                group = int(number)
                texts = batch["text"].filter(pa.array(numbers == number)).to_pylist()
                found += [pd.unique(grams(part)[0]) for part in chunks(texts)]
        if found:
            yield asked()
    return run


@frugal
def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in chunks(batch["text"]):
            counts = Counter()
            for words in part:
                counts.update(words)
            # The end of a text counts as a word of its own, written as ''.
            yield pd.DataFrame({"word": [w.decode() for w in counts] + [""],
                                "n": [*counts.values(), len(part)]})


DEALT = pa.schema([("part", pa.int32()), ("group", pa.int64()), ("grams", pa.binary()),
                   ("n", pa.binary())])
DEALT_SQL = "part int, group long, grams binary, n binary"


class Table:
    """Numbers by 64-bit key, for looking up millions of keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(2 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys = np.full(size + 64, np.uint64(2**64 - 1))
        self.values = np.zeros(size + 64, values.dtype)
        slots, rest = self._slots(keys), np.arange(len(keys))
        while len(rest):  # each free slot takes one key, the others move on
            free = self.keys[slots] == np.uint64(2**64 - 1)
            self.keys[slots[free]] = keys[rest[free]]
            won = self.keys[slots] == keys[rest]
            self.values[slots[won]] = values[rest[won]]
            slots, rest = (slots[~won] + 1) % len(self.keys), rest[~won]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its value or 0."""
        slots = self._slots(keys)
        seen = self.keys[slots]
        found = seen == keys
        out = np.where(found, self.values[slots], self.values.dtype.type(0))
        rest = np.flatnonzero(~found & (seen != np.uint64(2**64 - 1)))
        while len(rest):
            slots[rest] = (slots[rest] + 1) % len(self.keys)
            seen = self.keys[slots[rest]]
            hit = seen == keys[rest]
            found[rest[hit]], out[rest[hit]] = True, self.values[slots[rest[hit]]]
            rest = rest[~hit & (seen != np.uint64(2**64 - 1))]
        return found, out


@dataclass
class ByteModel:
    """Per order: log counts of (context, byte), and what each context costs.

    ``top`` and ``below`` hold a context's log total when it is asked first and
    the log total of the next shorter one after an escape from it.
    """

    counts: list[Table] = field(default_factory=list)
    contexts: list[Table] = field(default_factory=list)
    top: list[np.ndarray] = field(default_factory=list)
    below: list[np.ndarray] = field(default_factory=list)
    unseen: float = 0.0

    def logs(self, keys: np.ndarray) -> np.ndarray:
        """Natural log probability of the last byte of every gram."""
        out = np.zeros(len(keys))
        rest = np.arange(len(keys))
        cost = np.full((len(keys), 2), np.nan)  # log total, log chance of an escape
        for order in range(ORDER, -1, -1):
            mask = np.uint64((1 << 8 * (order + 1)) - 1)
            asked = keys[rest] & mask
            known, place = self.contexts[order].find(asked >> np.uint64(8))
            first = known & np.isnan(cost[rest, 0])
            cost[rest[first]] = self.top[order][place[first]]
            found, count = self.counts[order].find(asked)
            hit = rest[found]
            out[hit] += count[found] - cost[hit, 0]
            missed = known & ~found
            escape = cost[rest[missed], 1]
            out[rest[missed]] += escape
            cost[rest[missed]] = self.below[order][place[missed]]
            rest = rest[~found]
        out[rest] += self.unseen
        return out


def build_model(order: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ByteModel:
    """The model from counts ``n`` of grams of ``order`` bytes of context."""
    model = ByteModel()
    kept: list[tuple[np.ndarray, ...]] = []
    for k in range(ORDER + 1):
        at = order == k
        keys, counts = gram[at].astype(np.uint64), n[at].astype(float)
        contexts, place = np.unique(keys >> np.uint64(8), return_inverse=True)
        total = np.bincount(place, counts, len(contexts))
        distinct = np.bincount(place, minlength=len(contexts)).astype(float)
        # A byte counts 2n - 1 and each different byte gives 1 to the escape.
        top = np.log(2 * total)
        model.top.append(np.stack([top, np.log(distinct) - top], axis=1))
        model.contexts.append(Table(contexts, np.arange(len(contexts))))
        model.counts.append(Table(keys, np.log(2 * counts - 1)))
        if k:  # what is left of the shorter context once this one's bytes are excluded
            shorter = model.counts[k - 1].find(keys & np.uint64((1 << 8 * k) - 1))[1]
            excluded = np.bincount(place, (np.exp(shorter) + 1) / 2, len(contexts))
            suffix = contexts & np.uint64((1 << 8 * (k - 1)) - 1)
            at = model.contexts[k - 1].find(suffix)[1]
            left_n = np.maximum(kept[k - 1][0][at] - excluded, 0.0).round()
            left_d = np.maximum(kept[k - 1][1][at] - distinct, 0.0)
            # With nothing left there the escape is certain, and free.
            with np.errstate(divide="ignore"):
                log = np.log(2 * left_n)
                escape = np.where(left_d > 0, np.log(np.maximum(left_d, 1)) - log, 0.0)
            model.below.append(np.stack([np.where(left_d > 0, log, 0.0), escape], axis=1))
        else:
            model.below.append(np.zeros((len(contexts), 2)))
        kept.append((total, distinct))
    model.unseen = -np.log(max(1.0, 256 - (kept[0][1][0] if len(kept[0][1]) else 0)))
    return model


def part_model(short: tuple[np.ndarray, np.ndarray], grams: np.ndarray,
               n: np.ndarray) -> ByteModel:
    """The model of one part of the trie, from the short grams of all texts and
    the longest grams of the part."""
    counts = [masked(*(short if k < SHORT else (grams, n)), k + 1) for k in range(ORDER + 1)]
    return build_model(np.repeat(np.arange(ORDER + 1), [len(c[0]) for c in counts]),
                       *(np.concatenate([c[i] for c in counts]) for i in (0, 1)))


def _answer(short):
    """Log probabilities of the asked grams; the part's counts come first."""
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, model = (np.empty(0, np.uint64), np.empty(0, np.int64)), None
        for row in _rows(batches):
            asked = _values(row["grams"], np.uint64)
            if not row["group"].is_valid:
                counted = asked, _values(row["n"], np.int64)
                continue
            if model is None:
                model, counted = part_model(short.value, *counted), None
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["group"].as_py()]), pa.array([asked.tobytes()], pa.binary()),
                 pa.array([model.logs(asked).tobytes()], pa.binary())],
                names=["group", "grams", "logs"])
    return run


def gram_logs(texts: DataFrame, training: DataFrame) -> DataFrame:
    """Log probabilities of all grams of each ``group`` of texts, as bytes:
    ``group``, ``grams``, ``logs``. A group has a row for each part of the trie."""
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = stage(training.select("text").mapInArrow(_count_grams(parts), DEALT_SQL)
                    .repartitionById(parts, F.col("part")).mapInArrow(_add_counts, DEALT_SQL),
                    "compression_score")
    found = (counted.mapInArrow(_short_grams, "gram long, n long").groupBy("gram")
             .agg(F.sum("n").alias("n")).toArrow())
    short = spark.sparkContext.broadcast(
        (found["gram"].to_numpy().astype(np.uint64), found["n"].to_numpy()))
    asked = texts.select("group", "text").mapInArrow(_ask_grams(parts), DEALT_SQL)
    return (counted.unionByName(asked).repartitionById(parts, F.col("part"))
            .sortWithinPartitions(F.col("group").asc_nulls_first())
            .mapInArrow(_answer(short), "group long, grams binary, logs binary"))


def _scorer(frequent):
    """Per text: its score, its words' sum over the frequent ones, and the rest.

    The log probabilities of a group's grams come before its texts.
    """
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, row = frequent.value, TaskContext.get().partitionId() << 40
        group, answers, table = None, [], None
        for batch in batches:
            numbers, is_text = batch["group"].to_numpy(), batch["text"].is_valid().to_numpy(False)
            changes = (np.diff(numbers) != 0) | (np.diff(is_text.astype(int)) != 0)
            for a, b in pairwise([0, *(np.flatnonzero(changes) + 1), len(numbers)]):
                if a == b:
                    continue
                if numbers[a] != group:
                    group, answers, table = numbers[a], [], None
                same = batch.slice(a, b - a)
                if not is_text[a]:
                    answers += zip(same["grams"].to_pylist(), same["logs"].to_pylist(), strict=True)
                    continue
                if table is None:
                    table = Table(np.frombuffer(b"".join(g for g, _ in answers), np.uint64),
                                  np.frombuffer(b"".join(x for _, x in answers), float))
                    answers = []
                done = 0
                for part in chunks(same["text"].to_pylist()):
                    keys, begins = grams(part)
                    score = np.add.reduceat(table.find(keys)[1], begins) / np.log(10)
                    found = [[logs[w] for w in (*words, b"") if w in logs] for words in part]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.arange(row, row + len(part))), same["id"].slice(done, len(part)),
                        pa.array([len(words) + 1 for words in part], pa.int64()),
                        pa.array([len(f) for f in found], pa.int64()),
                        pa.array([float(sum(f)) for f in found]), pa.array(score),
                        pa.array([[w.decode() for w in (*words, b"") if w not in logs]
                                  for words in part], pa.list_(pa.string()))],
                        names=["row", "id", "n_tokens", "frequent", "base", "score", "others"])
                    done += len(part)
                    row += len(part)
    return run


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", frequent: int = 300_000) -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.

    Both scores are log10 probabilities of the words and the end of the text:
    ``base_score`` by word frequency alone, with 0.1 added to every count, and
    ``score`` by the byte model. NULL counts as the empty text, which has only
    an end. Without training texts nothing is known and ``train_tokens`` is 0.
    """
    spark = docs.sparkSession
    text = F.coalesce(quoted(text_col), F.lit("")).alias("text")
    texts = training.select(text)
    counts = stage(texts.mapInPandas(_count_words, "word string, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "compression_score")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scale = total + 0.1 * (distinct + 1)
    top = counts.orderBy(F.desc("n"), "word").limit(frequent).toArrow()
    logs = np.log10((top["n"].to_numpy() + 0.1) / scale)
    known = spark.sparkContext.broadcast(
        dict(zip([w.as_py().encode() for w in top["word"]], logs.tolist(), strict=True)))

    table = docs.select(quoted(id_col).alias("id"), text)
    kind = table.schema["id"].dataType.simpleString()
    grouped = stage(table.mapInArrow(_in_groups, f"group long, id {kind}, text string"),
                    "compression_score")
    together = grouped.unionByName(gram_logs(grouped, texts), allowMissingColumns=True)
    scored = stage(together.repartition("group").sortWithinPartitions(
        "group", F.col("text").isNotNull()).mapInArrow(
        _scorer(known), f"row long, id {kind}, n_tokens long, frequent long, base double, "
                               "score double, others array<string>"), "compression_score")
    log = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / scale)
    others = (scored.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
              .groupBy("row").agg(F.sum(log).alias("more"), F.count("n").alias("rare")))
    return scored.drop("others").join(others, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("frequent") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")
