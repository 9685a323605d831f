"""Near-duplicate texts by b-bit MinHash signatures.

A text is the set of its word shingles. Of each of ``HASHES`` random orders of
all shingles, the smallest one of a set is its minimum; two sets agree in a
minimum with a probability equal to their Jaccard similarity. Bands of minima
find candidates: sets that agree in all ``ROWS`` minima of a band. Afterwards
only the ``BITS`` lowest bits of each minimum are kept. Counting the positions
in which two packed signatures agree, less the share that agrees by chance,
estimates the similarity of a candidate pair. Pairs that remain are confirmed
on their full sets, so a link is never a mere estimate.

Texts with equal sets count as one from the start. A bucket of many different
texts is not compared pair by pair at first: each text meets the bucket's first
one and a few drawn by hash, other ones in every band. That links groups of many
near copies in time proportional to their size. Where such a bucket still holds
more than one component, the texts outside its largest component then meet all
others of the bucket, signature by signature in blocks, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.llm import bloom
from gasledger.llm.components import connected_components
from gasledger.llm.text import quoted
from gasledger.llm.workers import frugal
from gasledger.session import stage

SHINGLE = 5
HASHES, ROWS, BITS = 128, 4, 2
#: A pair of similarity 0.75 has an estimate below this once in a million.
MARGIN = 0.23
#: Buckets up to this size are compared pair by pair.
SMALL_BUCKET = 16
#: Members of larger buckets are compared in random groups of about this size.
GROUP = 3
#: Signatures on each side of a block of comparisons.
BLOCK = 1024

_random = np.random.default_rng(20)
_XOR = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_TIMES = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)
_PLACE = _random.integers(0, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_BAND = _random.integers(0, 1 << 63, HASHES // ROWS, dtype=np.uint64)


def shingles(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """The ordered distinct 64-bit hashes of a text's shingles.

    A text of fewer than ``width`` words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    wide = min(width, len(words))
    if not wide:
        return hashes
    mixed = np.full(len(words) - wide + 1, wide, np.uint64)
    for i in range(wide):
        mixed += (hashes[i:len(words) - wide + 1 + i] ^ _PLACE[i]) * _PLACE[i + 1]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _PLACE[0])


def minima(sets: np.ndarray) -> np.ndarray:
    """The smallest value of a set in each of the random orders."""
    keys = (sets >> np.uint64(32)).astype(np.uint32)
    parts = [((keys[i:i + 4096] ^ _XOR) * _TIMES).min(axis=1) for i in range(0, len(keys), 4096)]
    return np.min(parts, axis=0)


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, equal where all minima of the band are."""
    halves = lowest.view(np.uint64).reshape(len(_BAND), ROWS // 2)
    keys = _BAND.copy()
    for i in range(ROWS // 2):
        keys = (keys ^ halves[:, i]) * _PLACE[i]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """The low bits of all minima, one bit plane after the other, as 64-bit words."""
    planes = [np.packbits((lowest >> np.uint32(b)).astype(np.uint8) & 1) for b in range(BITS)]
    return np.concatenate(planes).view(np.int64)


@frugal
def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingles(text.as_py())
            if len(found):
                lowest = minima(found)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                             packed_bits(lowest), band_keys(lowest)))
            else:
                rows.append((0, None, None, None))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
            names=["id", "n_shingles", "set_hash", "bits", "bands"])


@frugal
def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(text.as_py()).view(np.int64) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(found, pa.list_(pa.int64()))], names=["id", "shingles"])


def estimate(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures, corrected for bits that agree by chance."""
    words = HASHES // 64
    apart = sum((F.bit_count(_differing(a, b, w, words)) for w in range(words)), F.lit(0))
    chance = 2.0 ** -BITS
    return (1 - apart / HASHES - chance) / (1 - chance)


def _differing(a: Column, b: Column, word: int, words: int) -> Column:
    """Set bits where any bit plane of the two signatures differs."""
    out = F.lit(0).cast("long")
    for plane in range(BITS):
        i = plane * words + word
        out = out.bitwiseOR(a[i].bitwiseXOR(b[i]))
    return out


def shared_bands(texts: DataFrame) -> DataFrame:
    """The texts of every band key that several share: ``band``, ``members``, ``text``.

    ``texts`` has ``id``, ``n_shingles``, ``bits`` and ``bands`` of different sets.
    """
    one = F.struct("id", "n_shingles", "bits").alias("text")
    entries = texts.select(F.explode("bands").alias("band"), one)
    sizes = stage(entries.groupBy("band").agg(F.count(F.lit(1)).alias("members"))
                  .filter("members > 1"), "near_dedup")
    return stage(entries.join(sizes, "band").select("band", "members", "text"), "near_dedup")


def candidate_pairs(shared: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a`` < ``b`` that may be similar, with their ``estimate``: all of
    small buckets, and of large ones enough to link groups of near copies."""
    group = F.when(F.col("members") <= SMALL_BUCKET, F.lit(0)).otherwise(
        F.pmod(F.xxhash64("text.id", "band"), F.ceil(F.col("members") / GROUP)))
    shared = shared.withColumn("group", group)
    other = shared.select("band", "group", F.col("text").alias("other"))
    met = shared.join(other, ["band", "group"]).select("text", "other")
    large = shared.filter(F.col("members") > SMALL_BUCKET)
    first = stage(large.groupBy("band").agg(F.min("text").alias("other")), "near_dedup")
    met = met.unionByName(large.join(first, "band").select("text", "other"))
    alike = estimate(F.col("text.bits"), F.col("other.bits"))
    sized = (F.least("text.n_shingles", "other.n_shingles")
             >= similarity * F.greatest("text.n_shingles", "other.n_shingles"))
    return (met.filter(F.col("other.id") != F.col("text.id")).filter(sized)
            .select(F.least("text.id", "other.id").alias("a"),
                    F.greatest("text.id", "other.id").alias("b"), alike.alias("estimate"))
            .filter(F.col("estimate") >= similarity - MARGIN).distinct())


def crossing_links(shared: DataFrame, found: DataFrame, table: DataFrame,
                   percent: int) -> DataFrame:
    """Links in large buckets between different components: ``a``, ``b``.

    ``found`` has the ``component`` of each ``node`` with a link. Most large
    buckets hold one component and need no more work. In the others, texts
    outside the largest component are compared with the whole bucket: first by
    signature, then, where that finds a likely partner, on the full sets. Both
    happen inside the blocks, so pairs are never rows; of the links from a text
    to one component, which all say the same, a block returns one.
    """
    large = shared.filter(F.col("members") > SMALL_BUCKET).select("band", "members", "text.*")
    placed = large.join(found, F.col("id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "id")).drop("node")
    parts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = stage(parts.groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"),
        (F.sum("n") - F.max("n")).alias("strays")).filter("strays > 0"), "near_dedup")
    placed = stage(placed.join(mixed, "band"), "near_dedup")

    def blocks(size: str) -> Column:
        return F.ceil(F.col(size) / BLOCK).cast("int")

    def own(size: str) -> Column:
        return F.pmod(F.xxhash64("id"), blocks(size)).cast("int")

    def each(size: str) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(size) - 1))

    block, values = ["band", "row", "column"], ["id", "n_shingles", "bits", "component"]
    strays = placed.filter(F.col("component") != F.col("main")).select(
        "band", own("strays").alias("row"), each("members").alias("column"),
        F.lit(True).alias("stray"), *values)
    everyone = placed.select("band", each("strays").alias("row"), own("members").alias("column"),
                             F.lit(False).alias("stray"), *values)
    met = strays.unionByName(everyone)
    likely = stage(met.groupBy(*block).applyInArrow(
        lambda rows: _with_likely_partner(rows, percent), met.schema), "near_dedup")
    sets = _shingled(_of(table, likely.select("id")))
    kind = met.schema["id"].dataType.simpleString()
    return likely.join(sets, "id").groupBy(*block).applyInArrow(
        lambda rows: _linked(rows, percent), f"a {kind}, b {kind}")


def _likely_partners(strays: pa.Table, others: pa.Table, percent: int) -> Iterator[np.ndarray]:
    """For each stray text, the positions of other components' texts it may be similar to."""
    bits, other_bits = (np.array(t["bits"].to_pylist(), np.int64).reshape(-1, BITS, HASHES // 64)
                        for t in (strays, others))
    size, other_size = (t["n_shingles"].to_numpy() for t in (strays, others))
    part, other_part = (t["component"].to_numpy() for t in (strays, others))
    chance = 2.0 ** -BITS
    for i in range(len(strays)):
        differing = np.bitwise_or.reduce(other_bits ^ bits[i], axis=1)
        apart = np.bitwise_count(differing.view(np.uint64)).sum(axis=1)
        alike = (1 - apart / HASHES - chance) / (1 - chance)
        sized = 100 * np.minimum(other_size, size[i]) >= percent * np.maximum(other_size, size[i])
        yield np.flatnonzero((alike >= percent / 100 - MARGIN) & sized & (other_part != part[i]))


def _sides(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    return rows.filter(rows["stray"]), rows.filter(pc.invert(rows["stray"]))


def _with_likely_partner(rows: pa.Table, percent: int) -> pa.Table:
    """The rows of a block that full sets have to settle."""
    strays, others = _sides(rows)
    wanted, other_wanted = np.zeros(len(strays), bool), np.zeros(len(others), bool)
    for i, partners in enumerate(_likely_partners(strays, others, percent)):
        wanted[i] = len(partners) > 0
        other_wanted[partners] = True
    return pa.concat_tables([strays.filter(pa.array(wanted)), others.filter(pa.array(other_wanted))])


def _linked(rows: pa.Table, percent: int) -> pa.Table:
    """The links of a block's stray texts, one for each component they lead to."""
    strays, others = _sides(rows)
    sets, other_sets = ([s.values.to_numpy() for s in t["shingles"]] for t in (strays, others))
    component = others["component"].to_numpy()
    left, right = [], []
    for i, partners in enumerate(_likely_partners(strays, others, percent)):
        if not len(partners):
            continue
        lengths = np.array([len(other_sets[j]) for j in partners])
        members = np.concatenate([other_sets[j] for j in partners])
        own = np.sort(sets[i])
        inside = own[np.minimum(np.searchsorted(own, members), len(own) - 1)] == members
        common = np.add.reduceat(inside.astype(np.int64), np.cumsum(lengths) - lengths)
        hits = partners[100 * common >= percent * (lengths + len(own) - common)]
        _, one = np.unique(component[hits], return_index=True)
        left += [i] * len(one)
        right += hits[one].tolist()
    return pa.table({"a": strays["id"].take(pa.array(left, pa.int64())),
                     "b": others["id"].take(pa.array(right, pa.int64()))})


def _shingled(table: DataFrame) -> DataFrame:
    """The full set of each text: ``id``, ``shingles``."""
    kind = table.schema["id"].dataType.simpleString()
    return stage(table.mapInArrow(_sets, f"id {kind}, shingles array<long>"), "near_dedup")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select("a").union(pairs.select("b")).toDF("id")


def _of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is among ``ids``, and a few others. Rows are wide and
    ids are many, so a Bloom filter picks them without a shuffle. A text of a large
    group comes in many pairs and blocks, but enters the filter once."""
    seen = stage(bloom.words(ids.distinct().select(F.explode(F.array(*bloom.slots(F.col("id"))))
                                        .alias("slot"))), "near_dedup")
    return bloom.with_hit(rows, F.col("id"), seen, "wanted").filter("wanted").drop("wanted")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side),
                                       F.col("shingles").alias(f"set_{side}")), side)
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.filter(100 * common >= percent * union).select("a", "b")


def settled(pairs: DataFrame, table: DataFrame, percent: int) -> DataFrame:
    """The components (``node``, ``component``) that the links among ``pairs`` make.

    Most texts are settled by their most similar candidate; the other pairs
    need their full sets only if that leaves them in different components.
    """
    sets = _shingled(_of(table, _ends(pairs)))
    likely = pairs.groupBy("b").agg(F.max_by("a", "estimate").alias("a"))
    links = stage(confirmed(likely.select("a", "b"), sets, percent), "near_dedup")
    found = connected_components(links)
    for side in ("a", "b"):
        pairs = pairs.join(found.select(F.col("node").alias(side),
                                        F.col("component").alias(f"of_{side}")), side, "left")
    open_pairs = stage(pairs.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
                       .select("a", "b"), "near_dedup")
    more = stage(confirmed(open_pairs, _of(sets, _ends(open_pairs)), percent), "near_dedup")
    return found if more.isEmpty() else connected_components(links.unionByName(more))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                percent: int = 75) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their sets have a Jaccard similarity of at least
    ``percent``; ``component_id`` is the smallest id that links lead to, and
    the document with that id is kept. NULL texts and texts without words link
    with nothing. Rows that repeat an id share its component.
    """
    table = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    kind = table.schema["id"].dataType.simpleString()
    signed = stage(table.mapInArrow(_signatures, f"id {kind}, n_shingles long, set_hash binary, "
                                                 "bits array<long>, bands array<long>"),
                   "near_dedup")
    different = stage(signed.filter("n_shingles > 0 and id is not null").groupBy("set_hash")
                      .agg(F.min(F.struct("id", "n_shingles", "bits", "bands")).alias("text"))
                      .select("set_hash", "text.*"), "near_dedup")
    shared = shared_bands(different)
    pairs = stage(candidate_pairs(shared, percent / 100), "near_dedup")
    found = settled(pairs, table, percent)
    crossing = stage(crossing_links(shared, found, table, percent), "near_dedup")
    if not crossing.isEmpty():
        found = connected_components(crossing.unionByName(found.toDF("a", "b")))

    of_set = stage(different.select("set_hash", "id").join(
        found, F.col("id") == F.col("node"), "left").select(
        "set_hash", F.coalesce("component", "id").alias("component_id")), "near_dedup")
    return signed.join(of_set, "set_hash", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     percent: int = 75) -> DataFrame:
    """The documents with one of each group of near copies, all columns kept.

    The one with the smallest id stays; rows without an id or words all stay.
    """
    judged = near_copies(docs, id_col, text_col, percent)
    dropped = stage(judged.filter(~F.col("kept")).select(quoted(id_col)).distinct(), "near_dedup")
    return docs.join(dropped, id_col, "left_anti").select(*[quoted(c) for c in docs.columns])
