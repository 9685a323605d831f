"""Phrases whose words come together more often than chance, counted exactly.

Counting phrases as text would shuffle nearly as many different phrases as
there are words, and frequent ones once more for every task that has them.
Instead tasks count hashes of phrases in blocks of text and deal them out by
hash. Each hash partition looks at what it gets twice. First it merges all into
a Misra-Gries summary with more counters than the partition's mass divided by
the wanted frequency, so every frequent phrase survives and memory stays
bounded. Then it counts the survivors exactly and picks, for each frequent one,
a block that has it. A last pass over the text lets only that block spell the
phrase out, so the number of rows does not grow with the number of blocks.

Words and pairs of words go first. Longer phrases are then only looked at where
all their pairs are frequent, since a phrase is at most as frequent as its parts.

Phrases are told apart by 96 bits of hash, so that different ones are not
counted together. Which of them are frequent, and which block names them, is
marked in bit filters of fixed size; what these let through by chance has no
count and is dropped.
"""

from __future__ import annotations

import pickle
import string
import tempfile
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gasledger.llm.text import quoted
from gasledger.llm.workers import frugal
from gasledger.session import stage

#: Bytes of text that a task counts at once.
BLOCK = 8_000_000
FILTER_BITS = 27
#: Counters of one summary; there are as many summaries as that takes.
COUNTERS = 1_000_000
UNDETERMINED = "und"

#: Lower-cases A to Z, turns marks and line ends into line ends and tabs into blanks.
MARKS = b".,;:!?\x0a\x0b\x0c\x0d"
CLEANED = bytes.maketrans(string.ascii_uppercase.encode() + MARKS + b"\t",
                          string.ascii_lowercase.encode() + b"\n" * len(MARKS) + b" ")
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(hashes: np.ndarray, shift: int) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(shift))) * MIX


class _Numbers(dict):
    """Numbers keys in the order in which they come."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class Block:
    """The words of some text of one group, as numbers; 0 stands between pieces."""

    def __init__(self, group: str, text: bytes):
        numbers = _Numbers({b"\n": 0, b"": 1})
        tokens = text.replace(b"\n", b" \n ").split(b" ")
        ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
        self.group, self.ids, self.words = group, ids[ids != 1], list(numbers)
        seed = xxhash.xxh3_64_intdigest(group)
        hashed = b"".join([xxhash.xxh3_128_digest(w, seed) for w in self.words])
        #: Two hashes of each word.
        self.lanes = [lane[self.ids] for lane in np.frombuffer(hashed, np.uint64).reshape(-1, 2).T]
        #: Tells blocks apart, whatever the order of their texts.
        self.key = self.lanes[0].sum(dtype=np.uint64)

    def starts(self, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each length, where its phrases start."""
        at = np.flatnonzero(self.ids)
        for length in range(1, longest + 1):
            at = at[at + length <= len(self.ids)]
            at = at[self.ids[at + length - 1] != 0]
            yield length, at

    def hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, where its phrases start, their hashes and 32 more bits of hash."""
        rolled = [np.zeros(len(self.ids), np.uint64) for _ in self.lanes]
        for length, at in self.starts(longest):
            mixed = []
            for word, so_far in zip(self.lanes, rolled, strict=True):
                so_far[at] = new = _mixed(so_far[at], 29) + word[at + length - 1]
                new = _mixed(new, 32)
                mixed.append(new ^ (new >> np.uint64(29)))
            yield length, at, mixed[0], (mixed[1] >> np.uint64(32)).astype(np.uint32)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Gathers the texts of each group into blocks; long texts are cut between pieces."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for group, text in zip(batch["group"], batch["text"], strict=True):
            group, text = group.as_py(), (text.as_py() or "").encode().translate(CLEANED)
            start = 0
            while start < len(text):
                end = text.find(b"\n", start + BLOCK)
                end = len(text) if end < 0 else end
                waiting.setdefault(group, []).append(text[start:end])
                sizes[group] = sizes.get(group, 0) + end - start
                start = end
                if sizes[group] >= BLOCK:
                    yield Block(group, b"\n".join(waiting.pop(group)))
                    sizes[group] = 0
    for group, texts in waiting.items():
        yield Block(group, b"\n".join(texts))


class Filter:
    """A fixed number of bits, one per range of hashes."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = self.places(hashes)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    @classmethod
    def of(cls, places: DataFrame) -> Filter:
        """Marks the numbers in the column ``place``."""
        bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
        number = F.col("place") + 1  # Spark's bitmaps count from 1
        stretches = (places.groupBy(F.bitmap_bucket_number(number).alias("bucket"))
                     .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")))
        # Together these are one filter of fixed size, whatever the corpus.
        for row in stretches.toLocalIterator():
            stretch = np.frombuffer(row["bits"], np.uint8)
            start = (row["bucket"] - 1) * len(stretch)
            bits[start:start + len(stretch)] = stretch
        return cls(bits)


class Summary:
    """A Misra-Gries summary of hashes: never more than ``size`` counters.

    Each time there are too many, all counts fall by the largest one that has no
    room, so a hash loses at most the mass divided by ``size``.
    """

    def __init__(self, size: int):
        self.size, self.lost = size, 0
        self.hashes, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.new: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.new.append((hashes, counts))
        self.waiting += len(hashes)
        if self.waiting > self.size:
            self.merge()

    def merge(self) -> None:
        hashes = np.concatenate([self.hashes, *[h for h, _ in self.new]])
        counts = np.concatenate([self.counts, *[c for _, c in self.new]])
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
        hashes = hashes[first]
        counts = np.add.reduceat(counts, first) if len(first) else counts
        if len(hashes) > self.size:
            fall = int(np.partition(counts, -self.size - 1)[-self.size - 1])
            stay = counts > fall
            hashes, counts, self.lost = hashes[stay], counts[stay] - fall, self.lost + fall
        self.hashes, self.counts, self.new, self.waiting = hashes, counts, [], 0

    def at_least(self, times: int) -> np.ndarray:
        """Hashes that may have come ``times`` times."""
        self.merge()
        return self.hashes[self.counts + self.lost >= times]


def _shares(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes starts in the sorted ``hashes``."""
    edges = [(part << 64) // parts for part in range(parts)]
    return np.searchsorted(hashes, np.array(edges, np.uint64))


def _named_by(hashes: np.ndarray, blocks: np.ndarray | np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each phrase together with the block that spells it out. Both must
    be marked, so that few other blocks do so by chance."""
    both = _mixed(hashes ^ blocks, 32)
    return both, both << np.uint64(32)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of ``keys`` starts."""
    new = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.r_[True, new][:len(keys[0])])


def _added(hashes: np.ndarray, checks: np.ndarray, counts: np.ndarray,
           blocks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Adds up the counts of equal phrases and keeps one block of each."""
    order = np.lexsort((checks, hashes))
    hashes, checks = hashes[order], checks[order]
    first = _runs(hashes, checks)
    counts = np.add.reduceat(counts[order], first) if len(first) else counts
    return hashes[first], checks[first], counts, blocks[order][first]


class Spool:
    """What the blocks dealt to one hash partition, on disk, to be read twice."""

    def __init__(self, file):
        self.file = file

    def add(self, row: dict) -> tuple[np.ndarray, np.ndarray]:
        pickle.dump(row, self.file)
        return self.read(row)[::2]

    @staticmethod
    def read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, their further bits and counts; those that came once are first."""
        hashes, more = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["counts"], np.uint32)
        counts = np.ones(len(hashes), np.int64)
        counts[len(hashes) - len(more):] = more
        return hashes, np.frombuffer(row["checks"], np.uint32), counts

    def count(self, likely: np.ndarray) -> tuple[np.ndarray, ...]:
        """Exact counts of the phrases with one of the sorted hashes ``likely``."""
        self.file.seek(0)
        found, waiting = [], 0
        while True:
            try:
                row = pickle.load(self.file)
            except EOFError:
                return _added(*map(np.concatenate, zip(*found, strict=True)))
            hashes, checks, counts = self.read(row)
            at = np.minimum(np.searchsorted(likely, hashes), len(likely) - 1)
            hit = np.flatnonzero(likely[at] == hashes)
            blocks = np.full(len(hit), row["block"], np.int64).view(np.uint64)
            found.append((hashes[hit], checks[hit], counts[hit], blocks))
            waiting += len(hit)
            if waiting > COUNTERS:
                found, waiting = [_added(*map(np.concatenate, zip(*found, strict=True)))], 0


DEALT = pa.schema([("part", pa.int32()), ("mass", pa.int64()), ("block", pa.int64()),
                   ("hashes", pa.binary()), ("checks", pa.binary()), ("counts", pa.binary())])
COUNTED = ["hash", "check", "count", "places"]


def _counted(table: DataFrame, lengths: range, times: int, parts: int, pairs=None) -> DataFrame:
    """Counts all phrases of these lengths that come ``times`` times or more, by their
    hashes. ``places`` marks each, and the block to spell it out, in a filter."""

    @frugal
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masses = np.zeros(parts, np.int64)
        for block in _blocks(batches):
            known = Filter(pairs.value) if pairs else None
            likely = np.zeros(len(block.ids), bool)
            for length, at, hashes, checks in block.hashes(lengths[-1]):
                if known and length == 2:
                    likely[at] = known.has(hashes)
                elif known and length > 2:
                    # Each of the phrase's pairs must be frequent.
                    kept = np.logical_and.reduce([likely[at + i] for i in range(length - 1)])
                    hashes, checks = hashes[kept], checks[kept]
                if length not in lengths:
                    continue
                order = np.argsort(hashes)
                hashes, checks = hashes[order], checks[order]
                first = _runs(hashes, checks)
                counts = np.diff(np.r_[first, len(hashes)])
                hashes, checks = hashes[first], checks[first]
                starts = _shares(hashes, parts)
                rows = []
                for part, (start, end) in enumerate(zip(starts, np.r_[starts[1:], len(hashes)], strict=True)):
                    h, x, c = hashes[start:end], checks[start:end], counts[start:end]
                    masses[part] += c.sum()
                    once = c == 1
                    if len(h):
                        rows.append((part, None, block.key.astype(np.int64).item(),
                                     h[once].tobytes() + h[~once].tobytes(),
                                     x[once].tobytes() + x[~once].tobytes(),
                                     c[~once].astype(np.uint32).tobytes()))
                if rows:
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(DEALT.names, row, strict=True)) for row in rows], DEALT)
        yield pa.RecordBatch.from_pylist(
            [{"part": p, "mass": int(m)} for p, m in enumerate(masses) if m], DEALT)

    @frugal
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One by one, since they are large.
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch)))
        for _, same in groupby(rows, key=lambda row: row["part"]):
            mass, summary = 0, None
            with tempfile.TemporaryFile() as file:
                spool = Spool(file)
                for row in same:
                    if row["mass"] is not None:  # these rows come first
                        mass += row["mass"]
                        continue
                    summary = summary or Summary(mass // times + 1)
                    summary.add(*spool.add(row))
                if not summary or not len(likely := summary.at_least(times)):
                    continue
                hashes, checks, counts, blocks = spool.count(likely)
            often = counts >= times
            hashes, checks, counts, blocks = hashes[often], checks[often], counts[often], blocks[often]
            places = np.stack([Filter.places(h) for h in (hashes, *_named_by(hashes, blocks))], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(checks.astype(np.int64)), pa.array(counts),
                 pa.array(list(places), pa.list_(pa.int64()))], names=COUNTED)

    shares = (table.mapInArrow(dealt, "part int, mass long, block long, hashes binary, checks binary, counts binary")
              .repartitionById(parts, "part").sortWithinPartitions("part", F.col("mass").isNull()))
    return stage(shares.mapInArrow(
        merged, "hash long, check long, count long, places array<long>"), "phrases")


def frequent_phrases(docs: DataFrame, times: int = 100, longest: int = 5,
                     text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """Every phrase of 1 to ``longest`` words that comes ``times`` times or more in
    its group: ``group``, ``phrase``, ``words`` and ``count``. A row without a
    phrase holds the number of all words of the group."""
    table = docs.select(F.coalesce(quoted(group_col), F.lit(UNDETERMINED)).alias("group"),
                        quoted(text_col).alias("text")).filter("text is not null")
    context = docs.sparkSession.sparkContext
    # A word and the blank after it take two bytes at least.
    words = (table.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // 2 + 1
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts, filters = None, []
    for lengths in (range(1, min(2, longest) + 1), range(3, longest + 1)):
        if lengths:
            parts = max(least, words * len(lengths) // (times * COUNTERS) + 1)
            new = _counted(table, lengths, times, parts, *filters)
            counts = counts.union(new) if counts else new
            marked = Filter.of(new.select(F.explode("places").alias("place")))
            filters.append(context.broadcast(marked.bits))

    def names(by_all: bool) -> DataFrame:
        """The frequent phrases, spelled out by one block each or by all that have them."""

        @frugal
        def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches):
                rows = [(None, 0, int(np.count_nonzero(block.ids)), None, None)]
                for length, at, hashes, checks in block.hashes(longest):
                    known = Filter(filters[length > 2].value)
                    kept = np.flatnonzero(known.has(hashes))
                    if not by_all:
                        kept = kept[np.logical_and(*map(known.has, _named_by(hashes[kept], block.key)))]
                    kept = kept[np.lexsort((checks[kept], hashes[kept]))]
                    kept = kept[_runs(hashes[kept], checks[kept])]
                    for start, h, x in zip(at[kept].tolist(), hashes[kept].view(np.int64).tolist(),
                                           checks[kept].tolist(), strict=True):
                        phrase = b" ".join([block.words[i] for i in block.ids[start:start + length]])
                        rows.append((phrase.decode(), length, None, h, x))
                phrases, lengths, totals, hashes, checks = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.group] * len(rows), pa.string()), pa.array(phrases, pa.string()),
                     pa.array(lengths, pa.int32()), pa.array(totals, pa.int64()),
                     pa.array(hashes, pa.int64()), pa.array(checks, pa.int64())],
                    names=["group", "phrase", "words", "total", "hash", "check"])

        spelled = table.mapInArrow(
            named, "group string, phrase string, words int, total long, hash long, check long")
        found = (spelled.join(counts.select("hash", "check", "count"), ["hash", "check"], "left")
                 .groupBy("group", "phrase", "words")
                 .agg(F.coalesce(F.max("count"), F.sum("total")).alias("count")))
        return stage(found.filter("count is not null"), "phrases")

    found = names(by_all=False)
    if found.filter("phrase is not null").count() < counts.count():
        # The rows came in other blocks this time, so some phrases had no block to name them.
        found = names(by_all=True)
    return found


def _joined(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def scored(frequent: DataFrame) -> DataFrame:
    """Phrases of two words or more with the weakest cut between their words.

    A cut gives ``l`` and ``r``, the counts of the parts, and 1000 times the
    ratio of the phrase's count to what chance would give; the lowest ratio
    counts, the earliest cut among equals.
    """
    totals = frequent.filter("phrase is null").select("group", F.col("count").alias("n"))
    known = frequent.filter("phrase is not null")
    cut = (known.filter("words > 1")
           .select("group", "phrase", "words", F.col("count").alias("a"),
                   F.split("phrase", " ").alias("w"))
           .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
           .select("group", "phrase", "words", "a", "k", _joined(F.col("w"), 1, F.col("k")).alias("left"),
                   _joined(F.col("w"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("group", F.col("phrase").alias(side), F.col("count").alias(name)),
                       ["group", side])
    cut = cut.join(totals, "group")

    def whole(name: str, digits: int) -> Column:
        return F.col(name).cast(f"decimal({digits},0)")

    # Products of up to 34 digits, so they are exact; ``div`` drops the fraction.
    ratios = cut.withColumn("top", (whole("a", 17) * whole("n", 16)) * F.lit(1000).cast("decimal(4,0)"))
    ratios = ratios.withColumn("base", whole("l", 17) * whole("r", 17))
    return (ratios.withColumn("score", F.expr("top div base"))
            .groupBy("group", "phrase", "words", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("group", "phrase", "words", "a", "cut.l", "cut.r", "n", "cut.score"))


def without_parts(phrases: DataFrame, percent: int = 100) -> DataFrame:
    """Phrases that do not lie inside a longer one which is at least ``percent``
    per cent as frequent."""
    words = F.split("phrase", " ")
    inner = (phrases.filter("words > 2").select("group", "words", F.col("a").alias("outer"), words.alias("w"))
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
             .select("group", _joined(F.col("w"), F.col("start"), F.col("length")).alias("phrase"), "outer")
             .groupBy("group", "phrase").agg(F.max("outer").alias("outer")))
    kept = F.col("outer").isNull() | (F.lit(100) * F.col("outer") < F.lit(percent) * F.col("a"))
    return phrases.join(inner, ["group", "phrase"], "left").filter(kept).drop("outer")


def collocations(docs: DataFrame, times: int = 100, longest: int = 5, top: int = 2000,
                 text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each group whose words belong together most.

    Columns: ``group_col``, ``rank``, ``phrase``, ``a`` (its count), ``l``, ``r``,
    ``n`` (all words of the group) and ``score``. Texts are lower-cased (A to Z)
    and cut at marks and line ends; phrases do not cross a cut. A NULL text has no
    words and a NULL group is ``und``; repeated rows all count.
    """
    frequent = frequent_phrases(docs, times, longest, text_col, group_col)
    found = without_parts(stage(scored(frequent), "phrases"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within shares of a group, so that no task sorts a whole group.
    share = found.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for by in (["group", "share"], ["group"]):
        share = share.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        share = share.filter(F.col("rank") <= top)
    return share.select(F.col("group").alias(group_col), F.col("rank").cast("long").alias("rank"),
                        "phrase", "a", "l", "r", "n", "score")
