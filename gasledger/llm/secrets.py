"""Secret scanning by patterns and by how badly a string compresses into tokens.

Known kinds of secrets are found by pattern. Any other key or password shows by
its token efficiency: a tokenizer's vocabulary holds the common pieces of words
and names, so ordinary strings need few tokens, while random ones need about
one for every two characters. A string is suspicious if it has fewer than
``RATIO`` letters and digits per token, marks left out, both as it stands and in
lower case. Digests, UUIDs and plain numbers look alike but are no secrets, and
are excluded.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Cuts letters, digits and marks apart, as the vocabulary was built.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
#: Every match has one of these words; looking for them first is much faster.
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

#: Strings of one word to be judged by their tokens.
SHORTEST = 12
LONG = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
MARKS = re.compile(r"[+/_=-]+")
#: Of the names and long words in Python's standard library about 1 in 100 have
#: fewer; of random strings in lower case, 9 in 10, and of mixed ones nearly all.
RATIO = 2.0
KNOWN = re.compile(
    r"[0-9a-fA-F]+|[0-9]+([-_/+=][0-9]+)*"  # digests and numbers
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")  # UUIDs

Span = tuple[int, int, int]


def patterns(text: str) -> list[Span]:
    """Secrets of the known kinds as (start, kind, end), ordered."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGNED):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def looks_random(string: str, encoding: tiktoken.Encoding, ratio: float) -> bool:
    """Whether the string has few letters and digits per token in either case."""
    size = len(MARKS.sub("", string))
    return size >= SHORTEST and all(
        size < ratio * sum(len(encoding.encode_ordinary(part)) for part in MARKS.split(form))
        for form in (string.lower(), string))


def random_strings(text: str, encoding: tiktoken.Encoding, ratio: float) -> list[Span]:
    """Long strings that have few characters per token, unless known to be harmless."""
    spans = []
    for m in LONG.finditer(text):
        if not KNOWN.fullmatch(m[0]) and looks_random(m[0], encoding, ratio):
            spans.append((m.start(), 3, m.end()))
    return spans


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[0] < end and start < span[2] for start, _, end in others)


def vocabulary(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def secrets(text: Column, tokenizer_dir: str | None = None, ratio: float = RATIO) -> Column:
    """All secrets of a text as an ordered array of ``kind``, ``start``, ``end``.

    Positions count code points and ``end`` is exclusive. A string found by
    its tokens is added as kind ``random`` where no pattern matched. NULL and
    empty texts have none.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = vocabulary(folder)
        for texts in batches:
            found = []
            for text in texts:
                spans = patterns(text or "")
                spans += [s for s in random_strings(text or "", encoding, ratio)
                          if not overlaps(s, spans)]
                found.append([{"kind": KINDS[kind], "start": start, "end": end}
                              for start, kind, end in sorted(spans)])
            yield pd.Series(found, dtype=object)

    return scan(text)
