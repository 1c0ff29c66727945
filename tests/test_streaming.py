"""Streaming jobs on a landing folder built by the test, checked against the batch answers."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loads
from ledgerline.operators import versions
from ledgerline.sources import sinks
from ledgerline.sources.tables import TRANSACTION_SCHEMA, read_customers, read_transactions
from ledgerline.streaming import jobs as streams
from tests.frames import Rows, assert_same_rows

# Rows added to the feed, made up for the test: a null date, a row landing
# 40 days late, and two different versions of one txn_id landing at the same instant.
ODD_ROWS = [
    (9_000_000_000_001, "C001", None, 12.5, datetime(2025, 2, 1, 10, 0)),
    (9_000_000_000_002, "C002", datetime(2025, 1, 5, 9, 0), 40.0, datetime(2025, 2, 14, 9, 0)),
    (9_000_000_000_003, "C003", datetime(2025, 1, 6, 8, 0), 5.0, datetime(2025, 1, 6, 9, 0)),
    (9_000_000_000_003, "C003", datetime(2025, 1, 6, 8, 0), 7.0, datetime(2025, 1, 6, 9, 0)),
]


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Rows(cols, [tuple(r) for r in df.select(*cols).collect()])


@pytest.fixture(scope="module")
def feed_parts(spark, data_root):
    """(all rows, landing folder of the first half by arrival, list of later chunks)."""
    base = read_transactions(spark, f"{data_root}/sf0.001")
    odd = spark.createDataFrame(ODD_ROWS, TRANSACTION_SCHEMA)
    rows = base.unionByName(odd)
    chunk = F.floor((F.year("ingested_at") * 12 + F.month("ingested_at") - 1) / 3)
    ids = sorted(r[0] for r in rows.select(chunk.alias("c")).distinct().collect())
    return rows, ids, chunk


def _land(spark, rows, ids, chunk, upto=None):
    """One file per arrival chunk, written in arrival order, so the file source
    sees rows in the order they landed (rows landing at the same instant share a file)."""
    folder = sinks.new_location(spark, "landing")
    for i in ids[:upto]:
        rows.where(chunk == F.lit(i)).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _append_chunks(rows, folder, ids, chunk, start):
    for i in ids[start:]:
        rows.where(chunk == F.lit(i)).coalesce(1).write.mode("append").parquet(folder)


def test_enrichment_stream_restarts_without_loss_or_doubles(spark, data_root, feed_parts):
    rows, ids, chunk = feed_parts
    customers = read_customers(spark, f"{data_root}/sf0.001")
    half = len(ids) // 2
    folder = _land(spark, rows, ids, chunk, upto=half)
    target, ckpt = sinks.new_location(spark, "enriched"), sinks.new_location(spark, "enriched_ckpt")
    streams.start_enrichment(streams.read_feed(spark, folder, files_per_batch=1), customers, target, ckpt).awaitTermination()
    _append_chunks(rows, folder, ids, chunk, half)
    streams.start_enrichment(streams.read_feed(spark, folder, files_per_batch=1), customers, target, ckpt).awaitTermination()
    expected = loads.loaded_rows(rows, customers, "2025-01-01")
    assert_same_rows(_rows(spark.read.parquet(target), ["processing_timestamp"]), _rows(expected, ["processing_timestamp"]))


def test_first_arrivals_stream_matches_batch(spark, feed_parts):
    rows, ids, chunk = feed_parts
    folder = _land(spark, rows, ids, chunk)
    target, ckpt = sinks.new_location(spark, "first"), sinks.new_location(spark, "first_ckpt")
    streams.start_first_arrivals(streams.read_feed(spark, folder, files_per_batch=1), target, ckpt).awaitTermination()
    got = sinks.read_streamed(spark, target, TRANSACTION_SCHEMA)
    assert_same_rows(_rows(got), _rows(versions.first_arrivals(rows)))
    tie = got.where(F.col("txn_id") == 9_000_000_000_003).collect()
    assert [r.amount for r in tie] == [7.0]


def test_first_arrivals_drop_a_repeat_after_sixty_days(spark):
    folder, target, ckpt = (sinks.new_location(spark, n) for n in ("late_repeat", "first_late", "first_late_ckpt"))
    for month in (1, 3):
        at = datetime(2025, month, 5, tzinfo=timezone.utc)
        spark.createDataFrame([(7, "C001", at, float(month), at)], TRANSACTION_SCHEMA).write.mode("append").parquet(folder)
        streams.start_first_arrivals(streams.read_feed(spark, folder), target, ckpt).awaitTermination()
    assert [r.amount for r in spark.read.parquet(target).collect()] == [1.0]


def test_first_arrivals_restart_replays_no_earlier_micro_batch(spark, tmp_path):
    folder, ckpt = sinks.new_location(spark, "replayed"), tmp_path / "replayed_ckpt"
    for day in (1, 2, 3):
        at = datetime(2025, 1, day, tzinfo=timezone.utc)
        spark.createDataFrame([(day, "C001", at, 1.0, at)], TRANSACTION_SCHEMA).write.mode("append").parquet(folder)
        streams.start_first_arrivals(streams.read_feed(spark, folder), str(tmp_path / "replayed"), str(ckpt)).awaitTermination()
    stored = {f.name for f in (ckpt / "state" / "0" / "0").iterdir()}
    # A whole state after each micro-batch, and no log of changes to go through.
    assert {"1.zip", "2.zip", "3.zip"} <= stored
    assert not [name for name in stored if name.endswith(".changelog")]


def test_first_micro_batch_stopped_while_it_publishes(spark, feed_parts, tmp_path):
    rows, ids, chunk = feed_parts
    folder, target, ckpt = _land(spark, rows, ids, chunk, upto=2), str(tmp_path / "first"), tmp_path / "first_ckpt"
    run = lambda: streams.start_first_arrivals(streams.read_feed(spark, folder), target, str(ckpt)).awaitTermination()
    run()
    # As if the run had ended with half of its files in place and before it noted the micro-batch as done.
    part = next((tmp_path / "first" / "micro_batch=0").glob("*.parquet"))
    part.with_name("part-left-over.parquet").write_bytes(part.read_bytes())
    for mark in (ckpt / "commits").glob("*0*"):
        mark.unlink()
    _append_chunks(rows, folder, ids, chunk, 2)
    run()
    run()
    assert_same_rows(_rows(sinks.read_streamed(spark, target, TRANSACTION_SCHEMA)), _rows(versions.first_arrivals(rows)))


def _run_in_parts(spark, start, parts):
    """The stream over parts of made-up rows, started again for each of them."""
    folder, target, ckpt = (sinks.new_location(spark, n) for n in ("parts", "parts_target", "parts_ckpt"))
    for part in parts:
        spark.createDataFrame(part, TRANSACTION_SCHEMA).write.mode("append").parquet(folder)
        start(streams.read_feed(spark, folder), target, ckpt).awaitTermination()
    return target


def _day(n, **more):
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=n, **more)


@pytest.mark.parametrize("cuts", [(), (2,), (1, 3, 5, 6)])
def test_corrections_are_compared_with_the_version_before(spark, cuts):
    rows = [
        (1, "C001", _day(0), 5.0, _day(0)), (1, "C001", _day(0), 5.0, _day(0)),  # delivered twice
        (1, "C001", _day(0), 6.0, _day(2)), (1, "C001", _day(0), None, _day(4)),
        (2, "C002", None, 1.0, _day(5)), (1, "C001", _day(0), None, _day(6)),  # nothing changed
        (2, "C002", _day(1), 1.0, _day(12)),  # exactly seven days later
        (2, "C002", _day(1), 9.0, _day(19, microseconds=1)),  # too late
    ]
    cuts = [0, *[c if c > 1 else 2 for c in cuts], len(rows)]
    target = _run_in_parts(spark, streams.start_corrections, [rows[a:b] for a, b in zip(cuts, cuts[1:]) if a < b])
    found = sinks.read_streamed(spark, target, streams.CORRECTION_SCHEMA).select(
        "txn_id", F.datediff("corrected_at", F.lit("2025-01-01")), "new_amount", F.datediff("replaced_at", F.lit("2025-01-01")), "old_amount"
    )
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 2, 6.0, 0, 5.0), (1, 4, None, 2, 6.0), (2, 12, 1.0, 5, 1.0)]


@pytest.mark.parametrize("cuts", [(), (3,), (1, 2, 4, 5, 6)])
def test_every_silence_gives_one_alert(spark, cuts):
    arrivals = [("A", 0), ("B", 1), (None, 2), ("A", 30), ("B", 40), ("C", 65), ("B", 100), ("C", 130)]
    rows = [(k, customer, None, None, _day(day)) for k, (customer, day) in enumerate(arrivals)]
    cuts = [0, *cuts, len(rows)]
    target = _run_in_parts(spark, streams.start_silence_alerts, [rows[a:b] for a, b in zip(cuts, cuts[1:])])
    found = sinks.read_streamed(spark, target, streams.SILENCE_SCHEMA).select(
        "customer_id", F.datediff("last_arrival", F.lit("2025-01-01")), F.datediff("alert_at", "last_arrival")
    )
    # Exactly 30 days are not too long: A was heard on day 30 in time, and B is not late on day 130.
    assert sorted(map(tuple, found.collect())) == [("A", 30, 30), ("B", 1, 30), ("B", 40, 30), ("C", 65, 30)]


def test_daily_totals_stream_matches_batch(spark, feed_parts):
    rows, ids, chunk = feed_parts
    folder = _land(spark, rows, ids, chunk)
    target, ckpt = sinks.new_location(spark, "daily"), sinks.new_location(spark, "daily_ckpt")
    streams.start_daily_totals(streams.read_feed(spark, folder, files_per_batch=2), target, ckpt).awaitTermination()
    expected = streams.daily_totals_stream(rows)
    assert_same_rows(_rows(spark.read.parquet(target)), _rows(expected))


def test_validity_counts_stream_matches_batch(spark, data_root, feed_parts):
    rows, ids, chunk = feed_parts
    customers = read_customers(spark, f"{data_root}/sf0.001")
    folder = _land(spark, rows, ids, chunk)
    target, ckpt = sinks.new_location(spark, "counts"), sinks.new_location(spark, "counts_ckpt")
    streams.start_validity_counts(
        streams.read_feed(spark, folder, files_per_batch=2), customers, target, ckpt
    ).awaitTermination()
    expected = streams.validity_counts_stream(rows, customers)
    assert_same_rows(_rows(spark.read.parquet(target)), _rows(expected))


def test_late_rows_and_windows_split_the_stream(spark, feed_parts):
    rows, ids, chunk = feed_parts
    folder = _land(spark, rows, ids, chunk)
    late_t, late_c = sinks.new_location(spark, "late"), sinks.new_location(spark, "late_ckpt")
    win_t, win_c = sinks.new_location(spark, "hourly"), sinks.new_location(spark, "hourly_ckpt")
    streams.start_late_capture(streams.read_feed(spark, folder, files_per_batch=1), late_t, late_c).awaitTermination()
    streams.start_windowed_totals(streams.read_feed(spark, folder, files_per_batch=1), win_t, win_c).awaitTermination()
    on_time, late = streams.split_late(rows)
    assert_same_rows(_rows(spark.read.parquet(late_t)), _rows(late))
    assert spark.read.parquet(late_t).where(F.col("txn_id") == 9_000_000_000_002).count() == 1
    windows = spark.read.parquet(win_t)
    hourly = (
        on_time.where(F.col("amount") > 0)
        .groupBy(F.window("transaction_date", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "s")
    )
    # Every emitted window is final: it equals the batch total of that hour.
    joined = windows.join(hourly, ["window_start", "window_end"], "left")
    assert joined.count() == windows.count() > 0
    mismatched = joined.where(
        F.col("n").isNull() | (F.col("row_count") != F.col("n")) | (F.abs(F.col("total_amount") - F.col("s")) > 1e-6)
    )
    assert mismatched.count() == 0


def test_first_arrivals_keep_their_ids_on_disk(spark, feed_parts):
    rows, ids, chunk = feed_parts
    folder, target, ckpt = _land(spark, rows, ids, chunk, upto=1), sinks.new_location(spark, "on_disk"), sinks.new_location(spark, "on_disk_ckpt")
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    query = streams.start_first_arrivals(streams.read_feed(spark, folder), target, ckpt)
    query.awaitTermination()
    state = query.lastProgress["stateOperators"][0]
    assert any(metric.startswith("rocksdb") for metric in state["customMetrics"])
    assert spark.conf.get(name) == before
