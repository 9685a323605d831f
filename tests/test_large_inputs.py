"""Results that must not depend on how Spark samples or lays out large inputs."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from gasledger.operators.allocation import running_sum
from gasledger.operators.numbering import assign_numbers
from gasledger.plans import stock
from gasledger.session import new_run_dir
from gasledger.sinks import append_new

ROWS = 400_000


def test_running_sum_of_one_hot_key(spark):
    rows = spark.range(ROWS).select(F.lit("hot").alias("key"), "id", F.lit(1).alias("v"),
                                    F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    sums = running_sum(rows, ["key"], ["id"], "v", "total", ranges=16)
    assert sums.filter("total != id + 1").count() == 0
    assert sums.count() == ROWS


def test_numbers_are_consecutive_in_every_scope(spark):
    new = spark.range(ROWS).select((F.col("id") % 2).alias("scope"), F.col("id").alias("at"),
                                   F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    used = spark.createDataFrame([(0, 10)], "scope long, no long")
    numbered = assign_numbers(new, used, "no", ["at"], ["scope"], ranges=16)
    found = {r["scope"]: (r["lo"], r["hi"], r["n"]) for r in numbered.groupBy("scope").agg(
        F.min("no").alias("lo"), F.max("no").alias("hi"),
        F.countDistinct("no").alias("n")).collect()}
    half = ROWS // 2
    assert found == {0: (11, 10 + half, half), 1: (1, half, half)}


def test_append_without_success_marker_adds_nothing_twice(spark):
    path = new_run_dir(spark, "append_test")
    rows = spark.range(100).withColumn("month", F.col("id") % 3)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for _ in range(2):
            append_new(spark, rows, path, ["id"], ["month"])
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert spark.read.parquet(path).count() == 100


def test_balance_stream_reads_a_table_of_part_files(spark, small_dir, tmp_path):
    for name in ("stock_balances", "gas_items", "stores"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    moves = spark.read.parquet(f"{small_dir}/stock_movements.parquet")
    moves.repartition(3).write.parquet(f"{tmp_path}/stock_movements.parquet")
    got = stock.stock_balance_stream(spark, str(tmp_path))
    want = stock.stock_balance_stream(spark, small_dir)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
