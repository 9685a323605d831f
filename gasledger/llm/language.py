"""Language identification by known words first, then by ever shorter letter groups.

A word the model has seen is scored by its log frequency in each language. An
unseen word is scored by groups of four letters; a group that is unseen too
falls back to its last three letters, then two, then one. A text belongs to the
language with the highest sum over all its words.

The model is fitted on at most about ``sample`` labelled rows, picked by a hash
of the id, which bounds what is broadcast. It holds hashes of its words and letter
groups in arrays, so that every Python worker only needs a few megabytes for it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.llm.text import quoted
from gasledger.llm.workers import frugal

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 4
#: Words whose scores a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Log frequency of what a language does not have.
LEAST = 1e-7


def letter_groups(word: str, length: int) -> list[str]:
    """All groups of ``length`` characters of the word between its end marks."""
    marked = f"_{word}_"
    return [marked[i:i + length] for i in range(max(1, len(marked) - length + 1))]


@frugal
def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            words = Counter()
            for text in texts:
                words.update(LETTERS.findall(text.lower()))
            # A leading blank tells a whole word from a group of letters.
            units = Counter({f" {word}": n for word, n in words.items()})
            for word, n in words.items():
                for length in range(1, LONGEST + 1):
                    for group in letter_groups(word, length):
                        units[group] += n
            yield pd.DataFrame({"lang": lang, "unit": list(units), "n": list(units.values())})


@dataclass
class LanguageModel:
    """Log frequencies per language: row ``i`` of ``scores`` for the unit whose hash
    is ``hashes[i]``; the last row is for unknown ones."""

    languages: list[str]
    hashes: np.ndarray
    scores: np.ndarray

    def find(self, units: list[str]) -> np.ndarray:
        """Row of each unit, -1 if it is unknown."""
        if not len(self.hashes):
            return np.full(len(units), -1)
        asked = _hashes(units)
        at = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
        return np.where(self.hashes[at] == asked, at, -1)


def _hashes(units: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units))


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang", sample: int = 10_000) -> LanguageModel:
    """Learn from the rows that have a text and a language; others are ignored."""
    rows = (labelled.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"),
                            quoted(lang_col).alias("lang")).dropna(subset=["text", "lang"]))
    share = min(1.0, sample / max(1, rows.count()))
    picked = (rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
              .select("text", "lang"))
    counts = (picked.mapInPandas(_count, "lang string, unit string, n long")
              .groupBy("lang", "unit").agg(F.sum("n").alias("n")))
    kind = F.when(F.col("unit").startswith(" "), 0).otherwise(F.length("unit"))
    counts = counts.withColumn("kind", kind)
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    known = (counts.join(totals, ["lang", "kind"])
             .select("lang", "unit", (F.col("n") / F.col("total")).alias("share"))).toArrow()
    languages = sorted(known["lang"].unique().to_pylist())
    hashes, rows_of = np.unique(_hashes(known["unit"].to_pylist()), return_inverse=True)
    scores = np.full((len(hashes) + 1, len(languages)), LEAST)
    place = {lang: i for i, lang in enumerate(languages)}
    scores[rows_of, [place[lang] for lang in known["lang"].to_pylist()]] = np.maximum(
        known["share"].to_numpy(), LEAST)
    return LanguageModel(languages, hashes, np.log(scores))


class Scorer:
    """Scores texts with a model, remembering the scores of the words it met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.empty((1 << 12, len(self.model.languages)))

    def words(self, words: list[str]) -> np.ndarray:
        """Log frequencies of each word per language, by letter groups if it is unseen."""
        found = self.model.find([f" {word}" for word in words])
        scores = self.model.scores[found]
        unseen = np.flatnonzero(found < 0)
        if len(unseen):
            of_word = [letter_groups(words[i], LONGEST) for i in unseen]
            groups = [group for some in of_word for group in some]
            rows = self.model.find(groups)
            for shorter in range(1, LONGEST):
                missing = np.flatnonzero(rows < 0)
                rows[missing] = self.model.find([groups[i][shorter:] for i in missing])
            sizes = np.array([len(some) for some in of_word])
            starts = np.cumsum(sizes) - sizes
            scores[unseen] = np.add.reduceat(self.model.scores[rows], starts) / sizes[:, None]
        return scores

    def text(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the likelihood of all languages."""
        if not text or not self.model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        words = LETTERS.findall(text.lower())
        if len(self.rows) > REMEMBERED:
            self.forget()
        rows = self.rows
        if new := [word for word in dict.fromkeys(words) if word not in rows]:
            first, last = len(rows), len(rows) + len(new)
            while last > len(self.table):
                self.table = np.concatenate([self.table, np.empty_like(self.table)])
            self.table[first:last] = self.words(new)
            rows.update(zip(new, range(first, last), strict=True))
        total = self.table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def predicted(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text, as one struct column.

    A text that is NULL or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Arrow columns hand over one text at a time; pandas would copy a whole batch.
    @F.arrow_udf("lang_pred string, score double")
    @frugal
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for texts in batches:
            found = [scorer.text(text.as_py()) for text in texts]
            langs, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang_pred", "score"])

    # Spark may evaluate a deterministic function once for each use, as in a filter and
    # in a column, with a further worker and model for each.
    return predict.asNondeterministic()(text)
