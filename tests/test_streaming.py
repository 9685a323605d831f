"""The balance stream gives the batch snapshot, across batches, copies and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq

from gasledger.operators.stock import details_of_rejects_only
from gasledger.plans import stock as jobs
from gasledger.sinks import read_published
from gasledger.streaming.balances import apply_batch, latest_snapshot, start_stream
from gasledger.plans.common import Tables
from gasledger.sources.schemas import STOCK_KEY

COLS = [*STOCK_KEY, "cur_stock", "cur_avg_rate", "cur_amount"]


def _land(table, landing, parts, names):
    n = table.num_rows
    for i in names:
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), landing / f"part-{i:03d}.parquet")


def test_stream_matches_batch_after_restart(spark, odd_dir, tmp_path):
    raw = pq.read_table(f"{odd_dir}/stock_movements.parquet")
    table = raw.sort_by([("posted_at", "ascending"), ("movement_id", "ascending")])
    landing = tmp_path / "landing"
    landing.mkdir()
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    opening = Tables(spark, odd_dir).stock_balances

    # First run sees two of five files, one per batch, then stops.
    _land(table, landing, 5, [0, 1])
    start_stream(spark, str(landing), opening, out, chk, max_files=1).awaitTermination()
    # A re-delivered copy of the first file's rows arrives later.
    pq.write_table(table.slice(0, 50), landing / "part-900.parquet")
    _land(table, landing, 5, [2, 3, 4])
    start_stream(spark, str(landing), opening, out, chk, max_files=2).awaitTermination()

    expected = sorted((tuple(r) for r in jobs.balance_update(spark, odd_dir).select(*COLS)
                      .collect()), 
                   key=repr)
    got = sorted((tuple(r) for r in latest_snapshot(spark, out).select(*COLS).collect()), 
                   key=repr)
    assert got == expected


def test_replayed_batch_overwrites_its_output(spark, odd_dir, tmp_path):
    moves = Tables(spark, odd_dir).stock_movements
    opening = Tables(spark, odd_dir).stock_balances
    out = str(tmp_path / "out")
    apply_batch(spark, moves, 0, out, opening)
    first = sorted((tuple(r) for r in latest_snapshot(spark, out).select(*COLS).collect()), 
                   key=repr)
    apply_batch(spark, moves, 0, out, opening)
    again = sorted((tuple(r) for r in latest_snapshot(spark, out).select(*COLS).collect()), 
                   key=repr)
    assert first == again


def test_only_rejected_movements_keep_their_details(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    rows = t.stock_movements.limit(1).selectExpr(
        "* except (movement_id, location_id, qty, amount)",
        "inline(array((1L, 5L, 2.0, 8.0), (2L, 5L, null, 8.0), (3L, null, 2.0, null))) "
        "as (movement_id, location_id, qty, amount)")
    moves = spark.createDataFrame(rows.select(*t.stock_movements.columns).collect(), t.stock_movements.schema)
    details = ["doc_type", "doc_id", "moved_at", "user_id"]
    before = {r.movement_id: r.asDict() for r in moves.collect()}
    after = {r.movement_id: r.asDict() for r in details_of_rejects_only(moves).collect()}
    assert after == before | {1: before[1] | dict.fromkeys(details)}

    out = str(tmp_path / "out")
    apply_batch(spark, moves, 0, out, t.stock_balances)
    rejects = {r.pop("movement_id"): r for r in (
        x.asDict() for x in read_published(spark, out, "rejects").collect())}
    assert {k: r["reject_reason"] for k, r in rejects.items()} == {2: "qty is NULL", 3: "amount is NULL"}
    assert all(r[c] == before[k][c] is not None for k, r in rejects.items() for c in details)
