"""Mixing sources to target weights by drawing blocks of words.

The words of a source, document after document, are laid end to end and cut
into blocks whose lengths differ by one word at most. A target says how many words the mix takes from
the source, and so how many slots it fills with the source's blocks. Every slot
falls into one of the output shards by a hash, which makes a shard's counts of
the sources multinomial draws while each source's total stays exact. A
pseudorandom permutation of the source's block numbers maps its slots to
blocks; a source that is taken more than once runs through the permutation
again, so no block is taken twice before every block was taken once. Slots and
blocks are then joined by block number.

All draws come from hashes of the data and ``seed``: a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gasledger.llm.text import WORD, quoted, word_count
from gasledger.session import stage

BLOCK_WORDS = 64
SLOTS_PER_SHARD = 1_000_000
SLOTS_PER_RUN = 100_000
#: Multiplying by a number that shares no factor with the number of blocks
#: permutes the block numbers. A source may have up to 2**32 blocks.
PRIMES = (2_147_483_647, 1_999_999_973, 1_500_000_001, 1_234_567_891, 1_000_000_007)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   repeats: int) -> DataFrame:
    """Words to take per source: ``source``, ``source_no``, ``source_size``, ``target``.

    Sources in code point order, NULL last, get the weights in turn. Together
    they take ``share`` times all words; a target stops at ``repeats`` times its
    source, and the others share the excess by weight. Hence a target is the
    smaller of its ceiling and weight x level, and the level is the largest
    that remains when the sources are capped one by one, lowest first.
    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", weight)
               .withColumn("ceiling", F.col("source_size") * float(repeats)))
    everything = Window.partitionBy()
    capped = (Window.orderBy(F.col("ceiling") / F.col("weight"), "source_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("ceiling").over(capped), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(capped), F.lit(0.0))
    return (sources.withColumn("level", left / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_no", "source_size",
                    F.least("ceiling", F.col("weight") * F.col("level")).alias("target")))


def _laid_out(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document with ``start``, the number of its first word in its source.

    A source may hold most of the rows, so its documents are summed in two
    steps: within chunks, about the square root of the number of documents,
    and then over the chunks.
    """
    chunks = max(1, round(sizes.count() ** 0.5))
    docs = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
            .select("id", "size", "source_no", "source_size", "target",
                    F.pmod(F.xxhash64("id", "size"), F.lit(chunks)).alias("chunk")))
    before = (Window.partitionBy("source_no").orderBy("chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (docs.groupBy("source_no", "chunk").agg(F.sum("size").alias("chunk_size"))
               .select("source_no", "chunk",
                       F.coalesce(F.sum("chunk_size").over(before), F.lit(0)).alias("offset")))
    within = (Window.partitionBy("source_no", "chunk").orderBy("id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    inner = docs.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return inner.join(offsets, ["source_no", "chunk"]).select(
        "id", "size", "source_no", "source_size", "target",
        (F.col("offset") + F.col("inner")).alias("start"))


def _with_blocks(table: DataFrame, block_words: int) -> DataFrame:
    """Adds how a source is cut: into ``blocks``, the first ``longer`` of which
    have ``shorter`` + 1 words and the others ``shorter``."""
    return (table.withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("shorter", F.expr("source_size div blocks"))
            .withColumn("longer", F.expr("source_size % blocks")))


def draw_slots(targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """The mix, a row per slot: ``shard``, ``source_no``, ``block``, ``turn``, ``words``.

    ``turn`` counts the runs through the source's blocks. ``words`` is the
    block length but for the last turn, whose slots share what is left of the
    target evenly, so that each source meets its target to the word.
    """
    quota = F.round("target").cast("long")
    plan = targets.filter(quota > 0).select("source_no", "source_size", quota.alias("quota"))
    plan = (_with_blocks(plan, block_words)
            .withColumn("rest", F.col("quota") % F.col("source_size"))
            .withColumn("last_slots", F.least("blocks", F.expr(
                "(rest + shorter - 1) div shorter")))
            .withColumn("slots", F.expr("quota div source_size * blocks + last_slots")))
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / SLOTS_PER_SHARD)
    # Runs of slots first, then the slots of each run: no task makes them all.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = plan.withColumn("shards", shards).withColumn("run", F.explode(F.expr(
        f"sequence(0L, (slots - 1) div {SLOTS_PER_RUN})"))).repartition(tasks, "source_no", "run")
    slots = runs.withColumn("slot", F.explode(F.expr(
        f"sequence(run * {SLOTS_PER_RUN}, least(slots, (run + 1) * {SLOTS_PER_RUN}) - 1)")))
    slots = slots.withColumn("turn", F.expr("slot div blocks"))

    draw = F.xxhash64("source_no", "turn", F.lit(seed))
    steps = F.filter(F.array(*[F.lit(p) for p in PRIMES]), lambda p: F.col("blocks") % p != 0)
    step = F.element_at(steps, (F.pmod(draw, F.size(steps)) + 1).cast("int"))
    block = F.pmod((F.col("slot") % F.col("blocks")) * (step % F.col("blocks"))
                   + F.pmod(draw, F.col("blocks")), F.col("blocks"))
    slots = slots.withColumn("block", block).withColumn("place", F.col("slot") % F.col("blocks"))
    whole = F.col("shorter") + (F.col("block") < F.col("longer")).cast("long")
    shared = F.expr("rest div last_slots + cast(place < rest % last_slots as long)")
    # So little may be missing from a whole turn that some slots just leave out a word.
    missing = F.col("source_size") - F.col("rest")
    words = (F.when(F.col("turn") < F.expr("quota div source_size"), whole)
             .when(F.col("rest") <= F.col("shorter") * F.col("blocks"), shared)
             .otherwise(whole - (F.col("place") < missing).cast("long")))
    return slots.select(
        F.pmod(F.xxhash64("source_no", "slot", F.lit(seed)), F.col("shards")).alias("shard"),
        "source_no", "block", "turn", words.alias("words"))


def draw_words(docs: DataFrame, weights: tuple[float, ...], share: float, repeats: int = 2,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The words the mix takes from each document, a row per document and block.

    ``id``, ``size``, ``source_size`` and ``target`` (those of its source) and
    ``start`` describe the document; it has words ``first`` to ``last`` - 1 in
    the slot of the given ``shard`` and ``turn``. These are NULL for a block
    that is not taken and for a document without words.
    """
    sizes = stage(docs.select(quoted(id_col).alias("id"), quoted(source_col).alias("source"),
                              word_count(quoted(text_col)).alias("size")), "mixing")
    targets = stage(source_targets(sizes, weights, share, repeats), "mixing")
    laid = _with_blocks(stage(_laid_out(sizes, targets), "mixing"), block_words)

    def block_of(word: str) -> str:
        return (f"if({word} < longer * (shorter + 1), ({word}) div (shorter + 1), "
                f"longer + ({word} - longer * (shorter + 1)) div shorter)")

    # The empty text touches no block; outer explode keeps its row.
    touched = F.when(F.col("size") > 0, F.expr(
        f"sequence({block_of('start')}, {block_of('start + size - 1')})"))
    pieces = laid.withColumn("block", F.explode_outer(touched))
    slots = draw_slots(targets, block_words, seed)
    begin = F.col("block") * F.col("shorter") + F.least("block", "longer")
    first = F.greatest("start", begin)
    last = F.least(F.col("start") + F.col("size"), begin + F.col("words"))
    taken = F.col("words").isNotNull() & (last > first)
    # Spark knows only the few sources that the slots stem from and would take
    # them for a small table to broadcast.
    return pieces.join(slots.hint("merge"), ["source_no", "block"], "left").select(
        "id", "size", "source_no", "source_size", "target", "start",
        F.when(taken, F.col("shard")).alias("shard"), F.when(taken, F.col("turn")).alias("turn"),
        F.when(taken, first - F.col("start")).alias("first"),
        F.when(taken, last - F.col("start")).alias("last"))


def words_taken(docs: DataFrame, weights: tuple[float, ...], share: float, **options) -> DataFrame:
    """One row per document: ``id``, ``size``, ``source_size``, ``target``, ``taken``.

    A document whose blocks are not drawn has 0 words taken; a NULL or empty
    text has size 0. Repeated rows are separate documents.
    """
    drawn = draw_words(docs, weights, share, **options)
    return (drawn.groupBy("source_no", "start", "id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(F.col("last") - F.col("first")), F.lit(0)).alias("taken"))
            .select("id", "size", "source_size", "target", "taken"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], share: float,
                id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix as documents: a row for each document and turn that takes words of it.

    The text is cut down to the words taken, joined by blanks; a text taken
    whole stays as it is. Other columns are repeated. Rows that share an id
    each get the words drawn for any of them.
    """
    drawn = draw_words(docs, weights, share, id_col=id_col, text_col=text_col, **options)
    spans = (drawn.filter("turn is not null").groupBy(F.col("id").alias("drawn_id"), "turn")
             .agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"),
                  F.sum(F.col("last") - F.col("first")).alias("taken"),
                  F.max("size").alias("size")))
    rows = docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("row"))
    text = F.col("row").getField(text_col)
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("spans", lambda s: F.slice(
        words, (s["first"] + 1).cast("int"), (s["last"] - s["first"]).cast("int")))), " ")
    joined = rows.join(spans, F.col("row").getField(id_col).eqNullSafe(F.col("drawn_id")))
    mixed = F.when(F.col("taken") >= F.col("size"), text).otherwise(cut)
    return joined.select(*[(mixed if c == text_col else F.col("row").getField(c)).alias(c)
                           for c in docs.columns])
