"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)``, runs its operator over a whole table and
returns one row per document, page, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasledger.llm import (
    complement_packing,
    compression_score,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    phrases,
    secrets,
    surrogates,
    url_rules,
    vector_dedup,
    whitening,
)
from gasledger.sources import read_table

#: Relative weights of the sources, in turn, and how much of all words they take.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5

#: Host, start of the path and verdict of every address rule.
ADDRESS_RULES = [
    ("org", "/", url_rules.ALLOW),
    ("example.org", "/es/", url_rules.BLOCK),
    ("example.org", "/en/1", url_rules.BLOCK),
    ("com", "/fr/", url_rules.ALLOW),
    ("com", "/de/", url_rules.BLOCK),
]

#: Stands in for a secret; a run on real data passes its own.
SURROGATE_KEY = "corpus"


def _held_out(parts: int, rest: int):
    """Documents kept from a model's training: a fixed share, by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _held_out(4, 2)
    model = language.fit(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language.predicted(docs, model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_copies(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the address rules, its own or its aliases'."""
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return url_rules.judge(read_table(spark, data_dir, "pages"), rules)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly parallel embeddings of the same label."""
    return vector_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _held_out(10, 0)
    scores = compression_score.score_texts(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    docs = read_table(spark, data_dir, "documents")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY).select(
        "doc_id", "text", "n_entities")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the weighted mix of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.words_taken(docs, SOURCE_WEIGHTS, MIX_SHARE).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts and positions of those found by pattern, and
    the positions of all."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets.secrets(F.col("text")).alias("found"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(joined(by_pattern), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"), count("random").alias("n_random"))


def whole_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of as few sequences of 1024 tokens as possible."""
    pieces = complement_packing.pack_whole(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components, a row per component.

    The vectors are turned into whole numbers first, so that each one's distance
    from the mean (``deviation``, times the squared number of vectors) is exact.
    """
    vectors = whitening.usable(read_table(spark, data_dir, "embeddings"), "embedding").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
        .alias("x"))
    models = whitening.fit(vectors, "x")
    learnt = spark.createDataFrame(
        [(size, m.count, m.sums(), m.total, m.identity_error, [float(v) for v in m.variances])
         for size, m in models.items()],
        "size int, n long, sums array<long>, total double, identity_error double, variances array<double>")
    apart = F.aggregate(F.zip_with("x", "sums", lambda x, s: F.col("n") * x - s),
                        F.lit(0).cast("long"), lambda total, d: total + d * d)
    return (vectors.withColumn("size", F.size("x")).join(F.broadcast(learnt), "size")
            .select("vec_id", "n", apart.alias("deviation"), "identity_error", "total", "variances",
                    F.posexplode(whitening.whitened(F.col("x"), models)).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                    (F.get("variances", F.col("at")) / F.col("total")).alias("explained"),
                    "identity_error"))
