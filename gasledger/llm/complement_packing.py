"""Packing documents into as few training sequences as possible.

Only documents longer than a sequence are cut. How the pieces go together
depends on nothing but their lengths, and there are no more different lengths
than a sequence has tokens. So the plan is made from the number of pieces of
each length, and it groups equal sequences: "these lengths together, so many
times". Its size depends on the sequence length alone, not on the corpus.

The plan goes from the longest pieces to the shortest. The gap a piece leaves is
looked up among the lengths, then among the sums of two and of three lengths. If
none fills it exactly, the longest piece that fits goes in, and the smaller gap is
looked up again. Each combination is used as often as there are pieces for it.

Pieces learn their place from their number among those of the same length. Every
task numbers its own; sums over the tasks before it do the rest, so texts are
encoded once and never gathered.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gasledger.llm.text import quoted
from gasledger.session import stage

#: One vocabulary in two forms: the second encodes faster, the first every text.
TOKENIZER, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
#: How the vocabulary cuts texts before encoding; part of its definition.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECES = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("task", pa.int64()), ("number", pa.int64())])

#: So many sequences that hold pieces of these lengths.
Pattern = tuple[int, tuple[int, ...]]


class Encoder:
    """Encodes texts as little-endian 32-bit ids."""

    def __init__(self, folder: str):
        self.folder = folder
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens=SPECIAL)
        self.slow: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:  # a run of blanks too long for its pattern matcher
            self.slow = self.slow or Tokenizer.from_file(os.path.join(self.folder, TOKENIZER))
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    """The encoder of this process, for all tasks of a worker."""
    return Encoder(folder)


def complement(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three of the lengths there are that add up to ``gap``.

    The fewest lengths win, then the longest ones. ``counts[n]`` pieces of
    length ``n`` are left."""
    if counts[gap]:
        return (gap,)

    def pair(total: int, most: int) -> tuple[int, int] | None:
        longer = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        fits = (counts[longer] > 0) & (counts[total - longer] > (longer * 2 == total))
        return (int(longer[fits.argmax()]), int(total - longer[fits.argmax()])) if fits.any() else None

    if found := pair(gap, gap):
        return found
    for first in range(gap - 2, (gap + 2) // 3 - 1, -1):
        if counts[first]:
            counts[first] -= 1
            rest = pair(gap - first, first)
            counts[first] += 1
            if rest:
                return (first, *rest)
    return None


def plan(counts: np.ndarray) -> list[Pattern]:
    """Groups of equal sequences that use up ``counts[n]`` pieces of each length ``n``;
    the last length is a full sequence."""
    counts, size = counts.copy(), len(counts) - 1
    made: list[Pattern] = []
    for length in range(size, 0, -1):
        while counts[length]:
            lengths, gap, left = [length], size - length, counts.copy()
            left[length] -= 1
            while gap:
                others = complement(left, gap)
                if others is None:  # nothing fills it exactly: the longest piece that fits
                    fitting = np.flatnonzero(left[1:gap + 1])
                    if not len(fitting):
                        break
                    others = (int(fitting[-1]) + 1,)
                np.subtract.at(left, list(others), 1)
                lengths += others
                gap -= sum(others)
            kinds, need = np.unique(lengths, return_counts=True)
            times = int((counts[kinds] // need).min())
            counts[kinds] -= need * times
            made.append((times, tuple(lengths)))
    return made


class Places:
    """Where each piece goes, by its length and its number among those of that length."""

    def __init__(self, patterns: list[Pattern]):
        first = 0
        slots: dict[int, list[tuple[int, int, int]]] = {}
        for times, lengths in patterns:
            offset = 0
            for length in lengths:
                slots.setdefault(length, []).append((times, first, offset))
                offset += length
            first += times
        self.slots = {}
        for length, rows in slots.items():
            times, firsts, offsets = np.array(rows, np.int64).T
            self.slots[length] = np.cumsum(times) - times, firsts, offsets

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequences, offsets = np.empty_like(numbers), np.empty_like(numbers)
        for length in np.unique(lengths):
            at = lengths == length
            starts, firsts, places = self.slots[int(length)]
            slot = np.searchsorted(starts, numbers[at], "right") - 1
            sequences[at] = firsts[slot] + numbers[at] - starts[slot]
            offsets[at] = places[slot]
        return sequences, offsets


def encoded_pieces(docs: DataFrame, tokens: int, end_id: int, folder: str) -> DataFrame:
    """The pieces of all documents, numbered by length within each task."""
    end = np.array([end_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(folder).encode, TaskContext.get().partitionId()
        seen = np.zeros(tokens + 1, np.int64)
        for batch in batches:
            rows, keys, size = [], [], 0
            for at, text in enumerate(batch["text"]):
                ids = np.concatenate([encode(text.as_py() or ""), end])
                # What is over a whole number of sequences comes first.
                cuts = [0, *range(len(ids) % tokens or tokens, len(ids) + 1, tokens)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    length = stop - start
                    rows.append((piece, start, length, ids[start:stop].tobytes(), task, seen[length]))
                    keys.append(at)
                    seen[length] += 1
                    size += length
                if size > 4_000_000 or at == len(batch) - 1:
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types, strict=True)]
                    yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(keys)), *columns],
                                                     names=["id", *PIECES.names])
                    rows, keys, size = [], [], 0

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary, "
                                "task long, number long")


def placed(places: Places, length: Column, number: Column) -> Column:
    """``sequence_id`` and ``offset`` of a piece, as one struct column."""
    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequences, offsets = places.find(lengths.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    return place(length, number)


def pack_whole(docs: DataFrame, tokens: int = 1024, end_id: int = 2, id_col: str = "doc_id",
               text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document; a row per piece of a document.

    ``id_col`` tells the document, ``piece``, ``start`` and ``length`` the piece,
    ``ids`` its token ids (little-endian, 32 bits each), ``sequence_id`` and
    ``offset`` its place. Documents end in ``end_id``; NULL and empty texts have
    only that token. Those of over ``tokens`` tokens are cut into full pieces
    after a first one that may be shorter. Repeated rows are packed one by one.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    table = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    pieces = stage(encoded_pieces(table, tokens, end_id, folder), "packing")
    by_task = stage(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("count")), "packing")
    counts = np.zeros(tokens + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("count").alias("count")).collect():
        counts[row["length"]] = row["count"]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0))
                            .alias("before"))
    place = placed(Places(plan(counts)), F.col("length"), F.col("number") + F.col("before"))
    return (pieces.join(before, ["length", "task"]).withColumn("place", place)
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids",
                    "place.sequence_id", "place.offset"))
