"""Fast encoding of long corpora with a word-level BPE tokenizer file."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Byte-level vocabularies keep printable bytes and shift the others past 255.
_SHIFTED = [b for b in range(256) if b < 33 or 127 <= b <= 160 or b == 173]
LETTERS = {b: 256 + i for i, b in enumerate(_SHIFTED)}
#: Latin and Cyrillic words without combining marks: all that normalising does
#: to them is lower-casing.
COMPOSED = re.compile("[!-~\u00a1-\u02af\u0400-\u0482\u048a-\u052f]+")


class _Recent(dict):
    """What ``learn`` returned for the keys asked lately, in two generations.

    When the young generation is full it becomes the old one, so that memory is
    bounded and frequent keys never have to be learnt again.
    """

    def __init__(self, learn, limit: int):
        super().__init__()
        self.learn, self.limit, self.old = learn, limit, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.learn(key)
        self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.old = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts as little-endian 32-bit ids, without special tokens.

    Serves tokenizer files that lower-case texts, drop white space and cut the
    rest with a pattern; such pieces are encoded independently of each other,
    so each different one needs to be encoded only once.
    """

    def __init__(self, path: str, remembered: int = 220_000):
        self.tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.tokenize = self.tokenizer.model.tokenize
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.pieces = _Recent(self._piece, remembered)
        self.words = _Recent(self._word, remembered)

    def _piece(self, piece: str) -> bytes:
        # The vocabulary writes every byte as a printable letter.
        plain = piece.isascii() and piece.isprintable()
        letters = piece if plain else piece.encode().decode("latin-1").translate(LETTERS)
        return array("I", [token.id for token in self.tokenize(letters)]).tobytes()

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():  # of ASCII letters only: no pattern cuts it
            return self.pieces[word.lower().decode()]
        if word[:-1].isalpha() and word[-1] < 128:  # and a mark or digit at its end
            return self.pieces[word[:-1].lower().decode()] + self.pieces[chr(word[-1])]
        text = word.decode()
        text = text.lower() if COMPOSED.fullmatch(text) else self.normalize(text)
        if text.isalpha():
            return self.pieces[text]
        return b"".join([self.pieces[p] for p in self.pattern.findall(text)])

    def forget(self) -> None:
        """Give back the memory of all words learnt; the tokenizer itself stays."""
        for learnt in (self.words, self.pieces):
            learnt.clear()
            learnt.old = {}

    def encode(self, text: str | None) -> bytes:
        ids = b"".join(map(self.words.__getitem__, (text or "").encode().split()))
        self.words.trim()
        self.pieces.trim()
        return ids


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, for all tasks of a worker."""
    return WordEncoder(path)
