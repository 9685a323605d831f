"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages of ``STAGES`` one after the other. Each reads what
its predecessor wrote, and all but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.llm import exact_dedup, language, mixing, near_dedup, packing
from gasledger.llm.jobs import MIX_SHARE, SOURCE_WEIGHTS
from gasledger.session import stage
from gasledger.sources import read_table


#: Least share of the likelihood of all languages that a text's own one must have.
CLEAR = 0.5


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; those without one in ``lang`` get it.

    A NULL, empty or letterless text goes, and one in which no language has at
    least ``CLEAR`` of the likelihood.
    """
    model = language.fit(docs)
    if not model.languages:  # without labels there is nothing to tell languages by
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = docs.withColumn("_language", language.predicted(docs, model, F.col("text")))
    clear = ((F.col("_language.lang_pred") != language.UNDETERMINED)
             & (F.col("_language.score") >= CLEAR))
    return judged.filter(clear).withColumn(
        "lang", F.coalesce("lang", "_language.lang_pred")).drop("_language")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The weighted mix of all sources; a document may come twice or in part."""
    mix = mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE)
    return mix.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences, a row per piece of a document."""
    return packing.pack(docs)


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return docs
