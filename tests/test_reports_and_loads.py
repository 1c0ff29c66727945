"""Approximate reports against exact answers, date validation, segments and load laws."""

from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import batch_start, parse_batch_date, utc_date
from ledgerline.operators import quality, reports, versions
from ledgerline.operators.ordered import value_block
from ledgerline.plans import jobs, loads
from ledgerline.sources import sinks
from ledgerline.sources.sinks import new_location
from ledgerline.sources.tables import CUSTOMER_SCHEMA, TRANSACTION_SCHEMA, read_customers, read_transactions


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return read_transactions(spark, sf001)


def test_approx_distinct_customers_within_error(feed):
    approx = {r.txn_day: (r.approx_customers, r.row_count) for r in reports.approx_distinct_customers_per_day(feed).collect()}
    rows = feed.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    exact = {
        r.txn_day: (r.n, r.rows)
        for r in rows.groupBy(utc_date("transaction_date").alias("txn_day"))
        .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    assert set(approx) == set(exact)
    for day, (n, rows_) in exact.items():
        est, count = approx[day]
        assert count == rows_
        if n <= 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_approx_quantiles_rank_error(feed):
    rows = feed.where(F.col("transaction_date").isNotNull() & (F.col("amount") > 0)).withColumn(
        "m", F.trunc(utc_date("transaction_date"), "month")
    )
    by_month = {}
    for r in rows.select("m", "amount").collect():
        by_month.setdefault(r.m, []).append(r.amount)
    for r in reports.approx_amount_quantiles(feed).collect():
        values = sorted(by_month[r.txn_month])
        n = len(values)
        assert r.row_count == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert q in values
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_exact_percentiles_nearest_rank(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(1, 11)] + [("b", 5.0)], "g string, amount double")
    got = {r.g: (r.row_count, r.p50, r.p90, r.p99) for r in reports.exact_percentiles(df, "g").collect()}
    assert got == {"a": (10, 5.0, 9.0, 10.0), "b": (1, 5.0, 5.0, 5.0)}


# Requested batch dates as they could appear in a run log, invented for the test.
DATE_CASES = [
    ("2025-01-02", datetime(2025, 1, 2, tzinfo=timezone.utc)),
    ("2024-02-29", datetime(2024, 2, 29, tzinfo=timezone.utc)),
    ("2025-01-02T03:04:05", datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)),
    ("2025-01-02 23:59:59", datetime(2025, 1, 2, 23, 59, 59, tzinfo=timezone.utc)),
    ("2025-02-29", None),
    ("2025-01-45", None),
    ("2025-13-01", None),
    ("2025-01-02T24:00:00", None),
    ("2025-01-02  00:00:00", None),
    (" 2025-01-02", None),
    ("2025-01-02 ", None),
    ("02/01/2025", None),
    ("2025/01/02", None),
    ("", None),
    (None, None),
    ("2025-01-02'; DROP TABLE processed_transactions; --", None),
]


def test_batch_start_column(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "batch_date string")
    got = {r.batch_date: r.start for r in df.select("batch_date", batch_start("batch_date").alias("start")).collect()}
    for text, expected in DATE_CASES:
        want = expected.replace(tzinfo=None) if expected else None
        assert got[text] == want, text


@pytest.mark.parametrize("text,expected", DATE_CASES[:-2])
def test_parse_batch_date_agrees(text, expected):
    if expected is None:
        with pytest.raises(ValueError):
            parse_batch_date(text)
    else:
        assert parse_batch_date(text) == expected


def test_parse_batch_date_accepts_dates():
    assert parse_batch_date(date(2025, 1, 1)) == datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2025, 1, 1, 23, 30, tzinfo=timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("ts")).first()[0] == date(2025, 1, 1)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0] == date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_check_input_schema_flags_types(spark, sf001):
    txns, custs = read_transactions(spark, sf001), read_customers(spark, sf001)
    rows = quality.check_input_schema(spark, {"transaction_log": txns, "customers": custs}).collect()
    assert len(rows) == 6 and all(r.ok for r in rows)
    bad = quality.schema_check_rows(
        {
            "transaction_log": txns.withColumn("amount", F.col("amount").cast("string")).drop("customer_id"),
            "customers": custs.withColumn("transaction_date", F.lit(1)),
        }
    )
    by_col = {(t, c): (found, ok) for t, c, _, found, ok in bad}
    assert by_col[("transaction_log", "amount")] == ("string", False)
    assert by_col[("transaction_log", "customer_id")] == (None, False)
    ntz = quality.schema_check_rows(
        {"transaction_log": txns.withColumn("transaction_date", F.col("transaction_date").cast("timestamp_ntz")),
         "customers": custs}
    )
    assert all(r[4] for r in ntz)


def test_segments_cover_known_customers_in_spend_order(spark, sf001):
    seg = jobs.customer_segments(spark, sf001, k=4).cache()
    try:
        assert seg.select("customer_id").distinct().count() == seg.count()
        assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
        means = [r.m for r in seg.groupBy("segment").agg(F.avg(F.log1p("total_spend")).alias("m")).orderBy("segment").collect()]
        assert means == sorted(means)
        again = jobs.customer_segments(spark, sf001, k=4)
        assert seg.select("customer_id", "segment").exceptAll(again.select("customer_id", "segment")).count() == 0
    finally:
        seg.unpersist()


def test_incremental_windows_compose(spark, sf001):
    txns, custs = read_transactions(spark, sf001), read_customers(spark, sf001)
    split = sinks.new_location(spark, "arrivals_split")
    whole = sinks.new_location(spark, "arrivals_whole")
    loads.load_by_arrival(spark, txns, custs, split, "2025-01-10", since="2025-01-01")
    loads.load_by_arrival(spark, txns, custs, split, "2025-01-20")
    assert loads.next_window_start(spark, split) == datetime(2025, 1, 20, tzinfo=timezone.utc)
    loads.load_by_arrival(spark, txns, custs, whole, "2025-01-20", since="2025-01-01")
    a = sinks.read_loaded(spark, split).drop("processing_timestamp", "arrived_since")
    b = sinks.read_loaded(spark, whole).drop("processing_timestamp", "arrived_since")
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_shorter_repeat_of_an_arrival_window_loses_nothing(spark, sf001):
    txns, custs = read_transactions(spark, sf001), read_customers(spark, sf001)
    target = sinks.new_location(spark, "arrivals_repeated")
    run = lambda since, until: loads.load_by_arrival(spark, txns, custs, target, until, since=since)
    run("2025-01-05", "2025-01-20")
    rows = loads.read_arrived(spark, target).count()
    for since, until in [("2025-01-05", "2025-01-10"), ("2025-01-10", "2025-01-25"), ("2025-01-01", "2025-01-06")]:
        with pytest.raises(ValueError, match="other borders"):
            run(since, until)
    assert loads.read_arrived(spark, target).count() == rows > 0
    run("2025-01-05", "2025-01-20")
    assert loads.read_arrived(spark, target).count() == rows
    run("2025-01-05", "2025-01-25")
    run("2025-01-01", "2025-01-05")
    expected = txns.where("ingested_at >= '2025-01-01' AND ingested_at < '2025-01-25'")
    assert loads.read_arrived(spark, target).select("txn_id").distinct().join(expected, "txn_id", "left_anti").isEmpty()
    assert loads.next_window_start(spark, target) == datetime(2025, 1, 25, tzinfo=timezone.utc)


def test_loads_without_rows_leave_empty_tables(spark, sf001):
    assert jobs.incremental_by_arrival(spark, sf001, "2031-01-01", "2031-02-01").collect() == []
    assert jobs.upsert_processed_transactions(spark, sf001, "2030-01-01").collect() == []
    txns, custs = read_transactions(spark, sf001), read_customers(spark, sf001)
    target = sinks.new_location(spark, "no_days")
    assert loads.load_by_day(spark, txns, custs, target, "2030-01-01").total_records == 0


def test_merge_rerun_changes_nothing(spark, sf001):
    txns, custs = read_transactions(spark, sf001), read_customers(spark, sf001)
    target = sinks.new_location(spark, "merged")
    loads.merge_by_txn_id(spark, txns, custs, target, run_ts=datetime(2025, 8, 1, tzinfo=timezone.utc))
    snapshot = sinks.new_location(spark, "merged_snapshot")
    sinks.save(loads.read_merged(spark, target), snapshot, mode="errorifexists")
    loads.merge_by_txn_id(spark, txns, custs, target, run_ts=datetime(2025, 9, 1, tzinfo=timezone.utc))
    before, after = sinks.read_loaded(spark, snapshot), loads.read_merged(spark, target)
    assert before.count() == after.count()
    assert before.exceptAll(after).count() == 0
    assert after.groupBy("txn_id").count().where("count > 1").count() == 0


def test_day_partitions_keep_other_days(spark, sf001):
    df = jobs.write_processed_by_day(spark, sf001)
    stamps = df.groupBy((F.col("txn_day") >= F.lit("2025-05-01")).alias("late")).agg(
        F.count_distinct("processing_timestamp").alias("n"), F.max("processing_timestamp").alias("ts")
    )
    got = {r.late: (r.n, r.ts) for r in stamps.collect()}
    assert got[True][0] == 1 and got[False][0] == 1
    assert got[True][1] > got[False][1]


def test_first_arrivals_pick_earliest(spark):
    rows = [
        (1, "C1", datetime(2025, 1, 1), 5.0, datetime(2025, 1, 2)),
        (1, "C1", datetime(2025, 1, 1), 7.0, datetime(2025, 1, 3)),
        (2, "C2", datetime(2025, 1, 1), None, datetime(2025, 1, 2)),
        (2, "C2", datetime(2025, 1, 1), 3.0, datetime(2025, 1, 2)),
    ]
    df = spark.createDataFrame(
        rows, "txn_id long, customer_id string, transaction_date timestamp, amount double, ingested_at timestamp"
    )
    got = {r.txn_id: r.amount for r in versions.first_arrivals(df).collect()}
    assert got == {1: 5.0, 2: 3.0}


def test_merge_deletes_and_empties_days(spark):
    schema = "txn_id long, customer_id string, transaction_date timestamp, amount double, ingested_at timestamp"
    custs = spark.createDataFrame(
        [("C1", "Ann", True, datetime(2024, 1, 1))], "customer_id string, customer_name string, active boolean, updated_at timestamp"
    )
    day1, day2 = datetime(2025, 2, 1, 10), datetime(2025, 2, 2, 10)
    first = spark.createDataFrame(
        [(1, "C1", day1, 10.0, datetime(2025, 2, 3)), (2, "C1", day2, 20.0, datetime(2025, 2, 3)),
         (3, "C1", day2, 30.0, datetime(2025, 2, 3))],
        schema,
    )
    # Later arrivals: txn 1 corrected, txn 2 and 3 refunded to zero (no longer loaded).
    later = spark.createDataFrame(
        [(1, "C1", day1, 11.0, datetime(2025, 2, 4)), (2, "C1", day2, 0.0, datetime(2025, 2, 4)),
         (3, "C1", day2, None, datetime(2025, 2, 4))],
        schema,
    )
    target = sinks.new_location(spark, "merge_days")
    loads.merge_by_txn_id(spark, first, custs, target, "2025-01-01", run_ts=datetime(2025, 2, 3, tzinfo=timezone.utc))
    assert sorted(r.txn_id for r in loads.read_merged(spark, target).collect()) == [1, 2, 3]
    loads.merge_by_txn_id(spark, first.unionByName(later), custs, target, "2025-01-01",
                          run_ts=datetime(2025, 2, 4, tzinfo=timezone.utc))
    rows = loads.read_merged(spark, target).collect()
    assert [(r.txn_id, r.amount) for r in rows] == [(1, 11.0)]


def test_cumulative_counts_match_brute_force(spark):
    from ledgerline.operators.ordered import cumulative_counts

    # Values across signs, magnitudes, ties and a NaN, invented for the test.
    values = [-1e6, -250.5, -3.0, -0.01, 0.0, 0.0, 0.01, 1.0, 1.0, 2.5, 99.99, 100.0, 1e5, 3e9, float("nan")]
    rows = [("g1", v, i % 3 + 1) for i, v in enumerate(values)] + [("g2", 5.0, 2), ("g2", -5.0, 1)]
    df = spark.createDataFrame(rows, "g string, v double, n long").groupBy("g", "v").agg(F.sum("n").alias("n"))
    data = [(r.g, r.v, r.n) for r in df.collect()]

    def key(v):
        return (1, 0.0) if v != v else (0, v)

    for descending in (False, True):
        got = {
            (r.g, key(r.v)): (r.c, r.t)
            for r in cumulative_counts(df, ["g"], "v", "n", descending=descending, output="c", total="t").collect()
        }
        for g, v, _ in data:
            same = [(vv, nn) for gg, vv, nn in data if gg == g]
            if descending:
                want = sum(nn for vv, nn in same if key(vv) >= key(v))
            else:
                want = sum(nn for vv, nn in same if key(vv) <= key(v))
            assert got[(g, key(v))] == (want, sum(nn for _, nn in same))


def _days_on_disk(target):
    return {str(p): p.stat().st_mtime_ns for p in Path(target).rglob("part-*")}


def test_merge_after_a_stopped_one_keeps_stored_rows(spark, monkeypatch):
    zone = timezone.utc
    row = lambda k, amount: (k, "C001", datetime(2025, 1, 5, 9, tzinfo=zone), amount, datetime(2025, 1, 6, k, tzinfo=zone))
    rows = lambda *r: spark.createDataFrame(list(r), TRANSACTION_SCHEMA)
    custs = spark.createDataFrame([("C001", "Okoro Mills", True, datetime(2024, 1, 1, tzinfo=zone))], CUSTOMER_SCHEMA)
    target = new_location(spark, "stopped_merge")
    loads.merge_by_txn_id(spark, rows(row(1, 5.0), row(2, 6.0)), custs, target)

    publish = loads.save

    def stop(df, path, *args, **kwargs):
        if path == target:
            raise RuntimeError("stopped")
        publish(df, path, *args, **kwargs)

    monkeypatch.setattr(loads, "save", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.merge_by_txn_id(spark, rows(row(3, 7.0)), custs, target)
    monkeypatch.setattr(loads, "save", publish)
    loads.merge_by_txn_id(spark, rows(row(4, 8.0)), custs, target)
    assert sorted(r.txn_id for r in loads.read_merged(spark, target).collect()) == [1, 2, 3, 4]

    before = _days_on_disk(target)
    assert loads.merge_by_txn_id(spark, rows(row(4, 8.0)), custs, target) == 0
    assert _days_on_disk(target) == before


def test_repeated_arrival_window_doubles_nothing(spark, sf001):
    txns, custs = read_transactions(spark, sf001), read_customers(spark, sf001)
    target = new_location(spark, "arrivals")
    for _ in range(2):
        loads.load_by_arrival(spark, txns, custs, target, "2025-01-10", since="2025-01-01")
    loaded = spark.read.parquet(target)
    assert loaded.count() == loads.arrived_rows(txns, custs, datetime(2025, 1, 1), datetime(2025, 1, 10)).count()


def test_counters_cover_the_returned_rows(spark, sf001):
    rows, counters = jobs.process_and_count(spark, sf001)
    n = len(rows.collect())
    assert counters.get["invalid_records"] + counters.get["processed_records"] == n > 0


def test_bad_date_is_rejected_before_reading(spark):
    with pytest.raises(ValueError, match="malformed batch_date"):
        jobs.run_batch(spark, "/no/such/folder", "2025-01-45")


def test_small_contract_cases(spark):
    texts = spark.createDataFrame([("2025-01-02T03:04:05\n",), ("2025-01-02T03:04:05",)], "s string")
    assert [r.v is None for r in texts.select(batch_start("s").alias("v")).collect()] == [True, False]
    day = datetime(2025, 1, 1, tzinfo=timezone.utc)
    txns = spark.createDataFrame([(1, "", day, 1.0, day), (2, "C9", day, 1.0, day)], TRANSACTION_SCHEMA)
    assert reports.approx_distinct_customers_per_day(txns).first().approx_customers == 2
    blocks = spark.createDataFrame([(float("nan"),), (float("inf"),), (1e308,)], "v double").select(value_block("v").alias("b"))
    assert [r.b for r in blocks.collect()] == sorted((r.b for r in blocks.collect()), reverse=True)
    assert blocks.distinct().count() == 3
