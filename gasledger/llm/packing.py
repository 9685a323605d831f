"""Packing tokenised examples into fixed-length training sequences.

Each example is a vector of three sizes: its tokens, one segment, and its
loss-bearing tokens. A sequence has a limit for each. It is filled by the
dot-product rule of vector bin packing: of the examples that fit, take the one
whose sizes point most in the direction of the room that is left. This pairs
examples that are heavy in one size with examples that are heavy in another.
When nothing fits any more, one example is cut to fill the rest; the remainder
goes back to the pool.

Every task packs the rows it reads, so texts are never shuffled, and holds only
a small pool of examples. It may leave one short sequence at its end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasledger.llm.text import quoted
from gasledger.llm.tokens import word_encoder
from gasledger.llm.workers import frugal

TOKENIZER = "word_bpe_49k.json"
PIECES = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("loss_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most; ``segments`` and ``loss`` default to
    ``tokens``, which they then never reach first."""

    tokens: int = 2048
    segments: int | None = None
    loss: int | None = None

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.segments or self.tokens,
                         self.loss or self.tokens], float)


@dataclass
class Example:
    """Tokens ``start`` to the end of a document; those before ``prompt`` bear no loss."""

    key: object
    ids: bytes
    prompt: int
    start: int = 0

    def sizes(self) -> tuple[int, int, int]:
        total = len(self.ids) // 4
        return total - self.start, 1, total - max(self.start, self.prompt)

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of its next tokens fit in the room for tokens and for loss."""
        free = max(0, self.prompt - self.start)
        return min(tokens, free + loss, len(self.ids) // 4 - self.start)


class Packer:
    """Fills sequences from a pool of examples; ``rows`` collects the pieces."""

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id = limits, first_id
        self.pool: list[Example] = []
        self.waiting = 0
        self.rows: list[tuple] = []

    def add(self, example: Example) -> None:
        self.pool.append(example)
        self.waiting += example.sizes()[0]
        # Long documents fill whole sequences alone, so the pool stays small.
        while example.sizes()[0] >= self.limits.tokens:
            self._place(example, example.fitting(self.limits.tokens, int(self.limits.room()[2])), 0)
            self.next_id += 1
        if not example.sizes()[0]:
            self.pool.pop()

    def _place(self, example: Example, length: int, offset: int) -> int:
        start, end = example.start, example.start + length
        self.rows.append((example.key, start, length, example.ids[4 * start:4 * end],
                          len(example.ids) // 4, max(0, end - max(start, example.prompt)),
                          self.next_id, offset))
        example.start = end
        self.waiting -= length
        return offset + length

    def fill(self) -> None:
        """Make one sequence."""
        sizes = np.array([e.sizes() for e in self.pool], float)
        full = self.limits.room()
        room, offset = full.copy(), 0
        while room[0] >= 1 and room[1] >= 1:
            fits = (sizes <= room).all(axis=1) & (sizes[:, 0] > 0)
            if fits.any() and (room[1] > 1 or sizes[fits, 0].sum() <= room[0]):
                i = int(np.where(fits, sizes @ (room / full**2), -1.0).argmax())
            else:  # nothing fits, or this is the last segment: cut the longest
                i = int(sizes[:, 0].argmax())
            length = self.pool[i].fitting(int(room[0]), int(room[2]))
            if not length:
                break
            before = sizes[i].copy()
            offset = self._place(self.pool[i], length, offset)
            sizes[i] = self.pool[i].sizes()
            room -= (length, 1, before[2] - sizes[i, 2])
        self.next_id += 1
        self.pool = [e for e in self.pool if e.sizes()[0]]


def pack(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id",
         text_col: str = "text", prompt_col: str | None = None, end_id: int = 1,
         tokenizer_dir: str | None = None, pool_sequences: int = 8) -> DataFrame:
    """Pack every document; a row per piece of a document in a sequence.

    ``id_col`` tells the document, ``start`` and ``length`` the piece, ``ids``
    its token ids (little-endian, 32 bits each), ``doc_tokens`` the document's
    tokens, and ``sequence_id`` and ``offset`` its place. A document is the
    prompt, if there is one, then the text, then ``end_id``; prompt tokens
    bear no loss. NULL and empty texts have only the end token. Repeated rows
    are packed one by one.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    end = np.array([end_id], "<u4").tobytes()
    table = docs.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"),
                        (quoted(prompt_col) if prompt_col else F.lit("")).alias("prompt"))
    key_type = table.schema["id"].dataType.simpleString()

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        packer = Packer(limits, TaskContext.get().partitionId() << 32)

        def made(id_type: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True))
            packer.rows = []
            kinds = [id_type, *PIECES.types]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["id", *PIECES.names])

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for key, text, prompt in zip(*(batch[c] for c in ("id", "text", "prompt")), strict=True):
                before = encoder.encode(prompt.as_py())
                packer.add(Example(key.as_py(), before + encoder.encode(text.as_py()) + end,
                                   len(before) // 4))
                while packer.waiting > pool_sequences * limits.tokens:
                    packer.fill()
                if len(packer.rows) > 2000:
                    yield made(id_type)
        while packer.pool:
            packer.fill()
        # The worker lives on, and its next task may need the memory for other work.
        encoder.forget()
        if packer.rows:
            yield made(id_type)

    pieces = table.mapInArrow(run, f"id {key_type}, start long, length long, ids binary, "
                                   "doc_tokens long, loss_tokens long, sequence_id long, "
                                   "offset long")
    return pieces.withColumnRenamed("id", id_col)
