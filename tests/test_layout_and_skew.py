"""Layout operators, skew handling and plan shape."""

import math

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from ledgerline.operators import layout, skew, versions
from ledgerline.operators.filters import scan_active_customers, scan_transactions
from ledgerline.plans.batch import detect_hot_keys, process_transactions
from ledgerline.sources.tables import read_customers, read_transactions
from tests.frames import Rows, assert_same_rows


def _rows(df):
    return Rows(df.columns, [tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return read_transactions(spark, sf001)


@pytest.fixture(scope="module")
def customers(spark, sf001):
    return read_customers(spark, sf001)


def test_salt_shape_and_spread(feed):
    salted = layout.salt_key(feed)
    bad = salted.where(
        F.col("customer_id").isNotNull() & ~F.col("salt").rlike(r"^.*_[0-9]$")
        | (F.col("customer_id").isNull() & F.col("salt").isNotNull())
        | (F.col("customer_id").isNotNull() & (F.substring_index("salt", "_", -1) == ""))
    )
    assert bad.count() == 0
    prefix_ok = salted.where(F.col("customer_id").isNotNull()).where(
        F.expr("substring(salt, 1, length(salt) - 2) = customer_id")
    )
    assert prefix_ok.count() == feed.where(F.col("customer_id").isNotNull()).count()
    hot = salted.where(F.col("customer_id") == "C001").groupBy("salt").count().collect()
    total = sum(r["count"] for r in hot)
    assert len(hot) == 10
    assert max(r["count"] for r in hot) <= 0.15 * total


def test_salt_is_repeatable(feed):
    a = layout.salt_key(feed).select("txn_id", "ingested_at", "amount", "salt")
    b = layout.salt_key(feed).select("txn_id", "ingested_at", "amount", "salt")
    assert a.exceptAll(b).count() == 0


def test_repartition_salted_places_by_salt(feed):
    out = layout.repartition_salted(feed)
    assert out.rdd.getNumPartitions() == 16
    tagged = layout.salt_key(out).withColumn("pid", F.spark_partition_id())
    assert tagged.groupBy("salt").agg(F.count_distinct("pid").alias("n")).where("n > 1").count() == 0
    c001 = tagged.where(F.col("customer_id") == "C001").select("pid").distinct().count()
    assert c001 > 1
    assert_same_rows(_rows(out), _rows(feed))


def test_coalesce_caps_partitions_without_shuffle(feed):
    wide = feed.repartition(16)
    out = layout.coalesce_output(wide)
    assert out.rdd.getNumPartitions() <= 4
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString().split("Coalesce")[0]
    narrow = feed.coalesce(1)
    assert layout.coalesce_output(narrow).rdd.getNumPartitions() == 1


def test_cache_scope_releases_on_error(feed):
    df = feed.select("txn_id")
    with pytest.raises(RuntimeError):
        with layout.cache_scope(df) as cached:
            assert cached.storageLevel == StorageLevel.MEMORY_AND_DISK
            cached.count()
            raise RuntimeError("block failed")
    assert df.storageLevel == StorageLevel(False, False, False, False, 1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(feed, customers, how):
    hot = {"C001": 7, "C002": 3, "C004": 5}
    salted = skew.salted_join(feed, customers, "customer_id", hot, how=how)
    plain = feed.join(customers, "customer_id", how)
    cols = plain.columns
    assert_same_rows(_rows(salted.select(*cols)), _rows(plain))


def test_anti_join_split_equals_anti_join(feed, customers):
    active = customers.where("active")
    hot = {"C001": 10, "C002": 10, "X999999": 10}
    split = skew.anti_join_split(feed, active, "customer_id", hot)
    plain = feed.join(active.select("customer_id").distinct(), "customer_id", "left_anti").select(*feed.columns)
    assert_same_rows(_rows(split), _rows(plain))


def test_rows_without_a_key_are_spread_and_the_feed_is_read_once(spark, feed, customers):
    keys = customers.where("active").select("customer_id").hint("shuffle_hash")
    nulls = feed.where("customer_id IS NULL")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        known = keys.distinct().withColumn("known", F.lit(True))
        for joined in (skew.anti_join_split(feed, keys), skew.salted_join(feed, known, how="left")):
            kept = joined.where("customer_id IS NULL")
            tasks = joined.withColumn("task", F.spark_partition_id()).where("customer_id IS NULL").select("task").distinct().count()
            assert kept.count() == nulls.count() > 0
            assert tasks > 1
        plan = skew.anti_join_split(feed, keys, hot_keys={"C001": 4})._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join LeftAnti") == 1 and "Union" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_dates_without_a_zone_are_utc_in_every_session(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Rows made up for the test: one second before the cut, and the cut itself.
        feed = spark.sql(
            "SELECT 'C001' customer_id, 5.0D amount, explode(array(timestamp_ntz'2024-12-31 23:59:59', timestamp_ntz'2025-01-01 00:00:00')) transaction_date"
        )
        names = spark.createDataFrame([("C001", "Ada")], "customer_id string, customer_name string")
        for rows in (scan_transactions(feed, "2025-01-01"), process_transactions(feed, names, "2025-01-01")):
            assert [r[0] for r in rows.select(F.unix_seconds("transaction_date")).collect()] == [1735689600]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hot_keys_are_bounded_and_exact_for_big_keys(feed):
    hot = detect_hot_keys(feed, min_share=0.01)
    exact = {r.customer_id: r.row_count for r in skew.hot_key_report(feed, min_share=0.01).collect()}
    assert set(k for k in exact if k is not None) <= set(hot)
    assert len(hot) <= 100


def test_approx_hot_keys_bounds(feed):
    n = feed.count()
    exact = {r.customer_id: r["count"] for r in feed.groupBy("customer_id").count().collect()}
    approx = {r.customer_id: r.est_rows for r in skew.approx_hot_keys(feed, min_share=0.01, capacity=250).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in approx
        if count < 0.005 * n:
            assert key not in approx
    for key, est in approx.items():
        assert exact[key] <= est <= exact[key] + 0.005 * n + 1


def test_broadcast_only_below_measured_size(spark, customers):
    active = scan_active_customers(customers)
    assert skew.measured_size(active, 10 * 1024 * 1024) is not None
    assert skew.measured_size(active, 1000) is None
    assert skew.measured_size(active, -1) is None


def test_job_plan_has_pushed_filters_and_no_python(spark, feed, customers):
    out = process_transactions(scan_transactions(feed), scan_active_customers(customers), hot_keys={"C001": 10})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(transaction_date), IsNotNull(amount), GreaterThanOrEqual(transaction_date" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_hot_key_share_threshold_is_inclusive(spark):
    df = spark.createDataFrame([("A",)] * 3 + [("B",)] * 97, "customer_id string")
    report = {r.customer_id: r.share for r in skew.hot_key_report(df, min_share=0.03).collect()}
    assert set(report) == {"A", "B"}
    assert math.isclose(report["A"], 0.03)


def test_stamp_time_one_instant_within_the_run(spark, feed):
    from datetime import datetime, timezone

    from ledgerline.operators.enrich import stamp_time

    before = datetime.now(timezone.utc).replace(tzinfo=None)
    values = stamp_time(feed).select("processing_timestamp").distinct().collect()
    after = datetime.now(timezone.utc).replace(tzinfo=None)
    assert len(values) == 1
    assert before <= values[0][0] <= after
    pinned = datetime(2025, 1, 1, tzinfo=timezone.utc)
    assert stamp_time(feed, pinned).select("processing_timestamp").distinct().collect()[0][0] == datetime(2025, 1, 1)


def test_salted_shuffle_join_splits_a_hot_key_over_tasks(spark, sf001):
    from ledgerline.plans import jobs

    # Small test data would otherwise be merged into one shuffle partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = jobs.salted_join_customers(spark, sf001)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        hot = joined.where(F.col("customer_id") == "C001").select(F.spark_partition_id().alias("p"))
        assert hot.distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_join_plan_report_lists_the_hot_keys(spark, sf001):
    from ledgerline.plans import jobs

    report = jobs.join_plan_report(spark, sf001).collect()
    extract = scan_transactions(read_transactions(spark, sf001))
    n = extract.count()
    exact = {r.customer_id: r["count"] for r in extract.groupBy("customer_id").count().collect()}
    big = {k for k, c in exact.items() if k is not None and c >= 0.01 * n}
    assert big <= {r.customer_id for r in report}
    for r in report:
        assert r.broadcast is True and r.customer_side_bytes <= r.broadcast_limit_bytes
        assert r.salt_buckets >= 10
        assert abs(r.est_rows - exact[r.customer_id]) <= 0.01 * n


def test_salted_join_with_many_hot_keys(feed, customers):
    ids = [r.customer_id for r in feed.groupBy("customer_id").count().orderBy(F.desc("count")).limit(40).collect()]
    hot = {k: 3 + i % 5 for i, k in enumerate(ids) if k is not None}
    salted = skew.salted_join(feed, customers, "customer_id", hot)
    plain = feed.join(customers, "customer_id")
    assert_same_rows(_rows(salted.select(*plain.columns)), _rows(plain))


def test_small_customer_side_is_broadcast_after_the_size_check(spark, sf001):
    from ledgerline.plans import jobs

    physical = jobs.join_customers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in physical or "BroadcastExchange" in physical
    assert "__salt" not in physical


def test_approx_hot_keys_treats_null_ids_as_one_key(spark):
    # Made-up ids: nulls hold 30% of the rows, one id 20%, the rest spread thin.
    rows = [(None,)] * 300 + [("K1",)] * 200 + [(f"K{i}",) for i in range(2, 502)]
    df = spark.createDataFrame(rows, "customer_id string").repartition(3)
    got = {r.customer_id: r.est_rows for r in skew.approx_hot_keys(df, min_share=0.05, capacity=50).collect()}
    assert set(got) == {None, "K1"}
    assert 300 <= got[None] <= 300 + 1000 // 51 + 1
    assert 200 <= got["K1"] <= 200 + 1000 // 51 + 1
