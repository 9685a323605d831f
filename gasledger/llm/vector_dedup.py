"""Near-duplicate vectors by iterative quantisation and multi-index hashing.

A rotation is learnt under which the signs of the coordinates make balanced
binary codes that lie close to the vectors, so near vectors differ in few bits.
Each index table sorts the vectors into cells by a few bits of the code, and the
vectors of a cell are compared by the cosine of the original vectors. A pair
is found if some table has both vectors in one cell.

The number of bits grows with the vectors of a label, so that cells stay about as
large. Up to ``CELL`` vectors are all compared with each other. Beyond that there
are enough tables to find a pair at a cosine of 0.98 with a probability of 0.99,
or 0.95 above two million vectors of one label. Large cells, as groups of near copies
make them, are compared in blocks.

Vectors of different length are never near, so each length has a rotation of its
own, fitted on at most about ``sample`` vectors; every vector is indexed. Equal
vectors are compared once for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.components import connected_components
from gasledger.llm.text import quoted
from gasledger.llm.workers import frugal
from gasledger.session import stage

CODE_BITS = 64
#: Vectors that a cell should have at most, if the bits of the code are balanced.
CELL = 8192
#: Most vectors of a cell that one task compares with as many others.
BLOCK = 16_384
#: Cosines that a task looks at together.
AREA = 1 << 20
#: Most bits of a cell.
DEEPEST = 12


def tables_for(bits: int) -> int:
    """Tables that find a pair at a cosine of 0.98 with a probability of 0.99, as far
    as the code has bits for them."""
    if not bits:
        return 1
    same = (1 - math.acos(0.98) / math.pi) ** bits
    return min(CODE_BITS // bits, math.ceil(math.log(0.01) / math.log(1 - same)))


def units(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length at length 1, with their positions. Those without a
    direction or with a missing part are left out."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(at)).flatten().cast(pa.float64(), safe=False)
        matrix = values.to_numpy(zero_copy_only=False).reshape(-1, size)
        with np.errstate(all="ignore"):
            matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
            matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        able = np.isfinite(matrix).all(axis=1)
        yield at[able], matrix[able]


def fit_rotation(vectors: np.ndarray, bits: int, rounds: int = 50) -> np.ndarray:
    """Projection whose signs are the code: principal axes, then turned step by
    step towards the corners of the cube that the codes stand for. Vectors with
    fewer axes than ``bits`` get the other bits from random turns."""
    _, _, axes = np.linalg.svd(vectors, full_matrices=False)
    axes = axes[:bits].T
    flat = vectors @ axes
    draw = np.random.default_rng(4)
    turns = [np.linalg.qr(draw.normal(size=(flat.shape[1],) * 2))[0]
             for _ in range(-(-bits // flat.shape[1]))]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turns[0] >= 0, 1.0, -1.0))
        turns[0] = left @ right
    return axes @ np.hstack(turns)[:, :bits]


def fit_rotations(table: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """A rotation for each length that some vector with a direction has."""
    able = (F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
            & F.exists("vector", lambda x: x != 0))
    usable = table.filter(able).withColumn("length", F.size("vector"))
    sizes = usable.groupBy("length").agg(F.count(F.lit(1)).alias("count"))
    picked = usable.join(F.broadcast(sizes), "length").filter(
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("count") < sample * 1_000_000)
    rows = picked.select("length", "vector").sort("length").toLocalIterator()
    rotations = {}
    for length, same in groupby(rows, key=lambda row: row["length"]):
        for _, matrix in units(pa.array([row["vector"] for row in same], pa.list_(pa.float64()))):
            rotations[length] = fit_rotation(matrix, CODE_BITS)
    return rotations


def _coder(rotations: dict[int, np.ndarray]):
    """Adds to batches of (id, label, vector) the length, the code and a digest that
    equal directions share; all three are NULL for a vector without a direction."""
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, codes = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
            twins = [None] * len(batch)
            for at, matrix in units(batch["vector"]):
                if not len(at):
                    continue
                lengths[at] = matrix.shape[1]
                signs = matrix @ rotations[matrix.shape[1]] >= 0
                codes[at] = np.packbits(signs, axis=1, bitorder="little").view(np.int64)[:, 0]
                for i, row in zip(at, matrix, strict=True):
                    twins[i] = xxhash.xxh3_128_digest(row.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["vector"], pa.array(lengths, mask=lengths == 0),
                 pa.array(codes, mask=lengths == 0), pa.array(twins, pa.binary())],
                names=["id", "label", "vector", "length", "code", "twin"])

    return run


def in_cells(rows: DataFrame, crowds: DataFrame) -> DataFrame:
    """The rows once for each table, with the ``bits`` of its cells and their ``cell``.

    ``crowds`` has the ``bits`` of each label and length with over ``CELL`` vectors.
    """
    tables = F.array(*[F.lit(tables_for(bits)) for bits in range(DEEPEST + 1)])
    sized = rows.join(F.broadcast(crowds), ["label", "length"], "left").withColumn(
        "bits", F.coalesce("bits", F.lit(0)))
    each = sized.withColumn("table", F.explode(F.sequence(F.lit(0), tables[F.col("bits")] - 1)))
    return each.withColumn("cell", F.expr("shiftrightunsigned(code, table * bits) & (shiftleft(1L, bits) - 1)"))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Let ``root``, the lowest member of each one's group, know the links ``a`` to ``b``."""
    a, b = root[a], root[b]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((above := root[root]) != root).any():
            root[:] = above
        a, b = root[a], root[b]


def _linked(rows: pa.Table, cosine: float) -> pa.Table:
    """The linked vectors of a block: ``id``, its links ``n`` and the smallest id of its group.

    A pair that an earlier table has in one cell too is left to that table.
    """
    rows = rows.sort_by("id").combine_chunks()
    (_, matrix), = units(rows["vector"].chunk(0))
    code, copies, part = (rows[name].to_numpy() for name in ("code", "copies", "part"))
    bits, table, row, column = (rows[name][0].as_py() for name in ("bits", "table", "row", "column"))
    upper, lower = np.flatnonzero(part == row), np.flatnonzero(part == column)
    links, root = np.zeros(len(rows)), np.arange(len(rows))
    step = max(1, AREA // max(1, len(lower)))
    for start in range(0, len(upper), step):
        some = upper[start:start + step]
        others = lower[start:] if row == column else lower
        i, j = np.nonzero(matrix[some] @ matrix[others].T >= cosine)
        i, j = some[i], others[j]
        new = i < j if row == column else np.full(len(i), True)
        for earlier in range(table):
            new &= (code[i] ^ code[j]) >> (earlier * bits) & ((1 << bits) - 1) != 0
        i, j = i[new], j[new]
        links += np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        _merge(root, i, j)
    found = np.flatnonzero(links)
    return pa.table({"id": rows["id"].take(pa.array(found)), "n": links[found].astype(np.int64),
                     "root": rows["id"].take(pa.array(root[found]))})


def links_in_cells(distinct: DataFrame, coded: DataFrame, cosine: float) -> DataFrame:
    """What each block of each cell knows of its linked vectors: ``id``, ``n``, ``root``.

    ``distinct`` has the vectors to compare and ``coded`` the codes of all.
    """
    crowds = stage(coded.groupBy("label", "length").agg(F.approx_count_distinct("twin").alias("n"))
                   .filter(F.col("n") > CELL).select("label", "length", F.least(
                       F.ceil(F.log2(F.col("n") / CELL)), F.lit(DEEPEST)).cast("int").alias("bits")),
                   "vector_dedup")
    cell = ["label", "length", "table", "cell"]
    crowded = coded.join(F.broadcast(crowds.select("label", "length")), ["label", "length"], "left_semi")
    large = stage(in_cells(crowded, crowds).groupBy(*cell).agg(F.approx_count_distinct("twin").alias("n"))
                  .filter(F.col("n") > BLOCK).select(*cell, F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")),
                  "vector_dedup")
    placed = in_cells(distinct, crowds).join(F.broadcast(large), cell, "left").withColumn(
        "parts", F.coalesce("parts", F.lit(1)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("twin"), "parts").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = placed.select(*cell, F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"),
                           "part", "bits", "id", "copies", "code", "vector")
    kind = distinct.schema["id"].dataType.simpleString()
    return blocks.groupBy(*cell, "row", "column").applyInArrow(
        lambda rows: _linked(rows, cosine), f"id {kind}, n long, root {kind}")


def near_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label",
                 sample: int = 10_000) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Vectors of equal label and length are linked if their cosine is at least
    ``cosine``. Vectors that are NULL, zero, hold a NULL or non-finite part or
    have no label link with nothing.
    """
    table = vectors.select(quoted(id_col).alias("id"), quoted(label_col).alias("label"),
                           quoted(vector_col).alias("vector"))
    kinds = {c: table.schema[c].dataType.simpleString() for c in table.columns}
    described = table.mapInArrow(_coder(fit_rotations(table, sample)), ", ".join(
        f"{name} {kind}" for name, kind in kinds.items()) + ", length int, code long, twin binary")
    # Vectors are wide, so what is written and joined leaves them out.
    coded = stage(described.drop("vector"), "vector_dedup")
    able = "twin is not null and label is not null and id is not null"
    smallest = [F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")]
    distinct = described.filter(able).groupBy("label", "twin").agg(
        *smallest, *[F.first(c).alias(c) for c in ("length", "code", "vector")])
    links = stage(links_in_cells(distinct, coded.filter(able), cosine), "vector_dedup")
    found = connected_components(links.select("id", "root")).withColumnRenamed("node", "id")
    of_twin = stage(coded.filter(able).groupBy("label", "twin").agg(*smallest)
                    .join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
                    .join(found, "id", "left").select(
        "label", "twin", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector_dedup")
    return (coded.select("id", "label", "twin").join(of_twin, ["label", "twin"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
