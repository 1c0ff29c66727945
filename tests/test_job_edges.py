"""The enrichment job on small hand-built inputs: boundaries, nulls, duplicates, empty input."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType, TimestampType

from ledgerline.operators.quality import InputSchemaError, count_validity
from ledgerline.operators.skew import JoinPlan
from ledgerline.plans.batch import LoadCheckError, process_transactions, run_batch
from ledgerline.sources.sinks import new_location, read_loaded

TXN_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("transaction_date", TimestampType()),
        StructField("amount", DoubleType()),
    ]
)
CUST_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("active", BooleanType()),
    ]
)


def ts(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


# Customers for the edge cases: duplicates, inactive, unknown flag, null id.
CUSTOMERS = [
    ("C001", "A", True),
    ("C002", "B", False),
    ("C003", "C", None),
    ("C004", "D", True),
    ("C004", "E", True),
    (None, "N", True),
]
# (customer_id, transaction_date, amount): one row per case.
TRANSACTIONS = [
    ("C001", ts(2025, 1, 1), 10.0),  # on the boundary
    ("C001", ts(2024, 12, 31, 23, 59, 59), 10.0),  # just before it
    ("C001", None, 10.0),  # null date
    ("C001", ts(2025, 1, 2), None),  # invalid amount
    ("C001", ts(2025, 1, 2), 0.0),  # zero: valid, not positive
    ("C001", ts(2025, 1, 2), -5.0),  # negative: valid, not positive
    ("C002", ts(2025, 1, 2), 10.0),  # inactive customer
    ("C003", ts(2025, 1, 2), 10.0),  # null active flag
    ("C004", ts(2025, 1, 2), 10.0),  # duplicate customer rows, tier Unknown
    ("c001", ts(2025, 1, 2), 10.0),  # keys are case-sensitive
    (None, ts(2025, 1, 2), 10.0),  # null keys never match
]
RUN_TS = datetime(2025, 6, 1, 12, 0, tzinfo=timezone.utc)

PLANS = [None, JoinPlan(broadcast=True), {"C001": 4, "C004": 3}]


@pytest.fixture()
def inputs(spark):
    return spark.createDataFrame(TRANSACTIONS, TXN_SCHEMA), spark.createDataFrame(CUSTOMERS, CUST_SCHEMA)


@pytest.mark.parametrize("plan", PLANS, ids=["shuffle", "broadcast", "salted"])
def test_transform_keeps_null_amounts_and_multiplies_duplicates(spark, inputs, plan):
    txns, custs = inputs
    active = custs.where(F.col("active"))
    out = process_transactions(txns, active, "2025-01-01", run_ts=RUN_TS, hot_keys=plan)
    rows = sorted(((r.customer_id, r.customer_name, r.amount, r.customer_category) for r in out.collect()), key=str)
    assert rows == sorted(
        [
            ("C001", "A", 10.0, "Gold"),
            ("C001", "A", None, "Gold"),
            ("C001", "A", 0.0, "Gold"),
            ("C001", "A", -5.0, "Gold"),
            ("C004", "D", 10.0, "Unknown"),
            ("C004", "E", 10.0, "Unknown"),
        ],
        key=str,
    )
    counts = count_validity(out).first()
    assert (counts.invalid_records, counts.processed_records) == (1, 5)
    assert {r.status for r in out.collect()} == {"PROCESSED"}
    assert {r.processing_timestamp for r in out.collect()} == {RUN_TS.replace(tzinfo=None)}


def test_transform_on_all_customer_rows(spark, inputs):
    txns, custs = inputs
    out = process_transactions(txns, custs.select("customer_id", "customer_name"), "2025-01-01", run_ts=RUN_TS)
    counts = count_validity(out).first()
    assert out.count() == 8
    assert (counts.invalid_records, counts.processed_records) == (1, 7)


def test_two_rows_one_null_amount(spark):
    txns = spark.createDataFrame([("C003", ts(2025, 2, 9), 41.5), ("C002", ts(2025, 3, 4), None)], TXN_SCHEMA)
    custs = spark.createDataFrame([("C003", "Okoro Mills", True), ("C002", "Lund & Sons", True)], CUST_SCHEMA)
    out = process_transactions(txns, custs, "2025-01-01", run_ts=RUN_TS)
    assert sorted((r.customer_id, r.customer_category) for r in out.collect()) == [("C002", "Silver"), ("C003", "Bronze")]
    counts = count_validity(out).first()
    assert (counts.invalid_records, counts.processed_records) == (1, 1)


@pytest.mark.parametrize("skew", ["auto", "detect", "aqe"])
def test_run_batch_loads_and_checks(spark, inputs, skew):
    txns, custs = inputs
    target = new_location(spark, "edge_target")
    report = run_batch(spark, txns, custs, target, "2025-01-01", run_ts=RUN_TS, skew=skew)
    assert (report.invalid_records, report.processed_records, report.total_records) == (0, 3, 3)
    rows = read_loaded(spark, target)
    assert rows.columns == [
        "customer_id", "customer_name", "transaction_date", "amount",
        "customer_category", "processing_timestamp", "status",
    ]
    assert sorted((r.customer_id, r.customer_name) for r in rows.collect()) == [("C001", "A"), ("C004", "D"), ("C004", "E")]


def test_run_batch_overwrite_replaces_and_empty_batch_empties(spark, inputs):
    txns, custs = inputs
    target = new_location(spark, "edge_target")
    run_batch(spark, txns, custs, target, "2025-01-01", run_ts=RUN_TS)
    report = run_batch(spark, txns, custs, target, "2030-01-01", run_ts=RUN_TS)
    assert (report.invalid_records, report.processed_records, report.total_records) == (0, 0, 0)
    loaded = read_loaded(spark, target)
    assert loaded.count() == 0
    assert len(loaded.columns) == 7


def test_run_batch_on_empty_inputs(spark):
    txns = spark.createDataFrame([], TXN_SCHEMA)
    custs = spark.createDataFrame([], CUST_SCHEMA)
    report = run_batch(spark, txns, custs, new_location(spark, "edge_target"), "2025-01-01")
    assert (report.invalid_records, report.processed_records, report.total_records) == (0, 0, 0)


@pytest.mark.parametrize("bad", ["2025-13-01", "2025-01-45", "01/02/2025", "", " 2025-01-01", "2025-01-01' OR '1'='1"])
def test_malformed_batch_date_is_rejected_before_reading(spark, inputs, bad):
    # Any read of these rows raises, so a ValueError proves nothing was read.
    txns, custs = inputs
    txns = txns.withColumn("amount", F.raise_error(F.lit("rows were read")).cast("double"))
    with pytest.raises(ValueError, match="batch_date"):
        run_batch(spark, txns, custs, new_location(spark, "edge_target"), bad)


def test_missing_column_stops_the_job(spark, inputs):
    txns, custs = inputs
    with pytest.raises(InputSchemaError):
        run_batch(spark, txns.drop("amount"), custs, new_location(spark, "edge_target"), "2025-01-01")


def test_load_check_error_is_a_runtime_error():
    assert issubclass(LoadCheckError, RuntimeError)


def test_each_run_reports_its_counters(spark, inputs, caplog):
    import logging

    txns, custs = inputs
    target = new_location(spark, "edge_target")
    with caplog.at_level(logging.INFO, logger="ledgerline.batch"):
        run_batch(spark, txns, custs, target, "2025-01-02", mode="append", run_ts=RUN_TS)
        run_batch(spark, txns, custs, target, "2025-01-01", mode="append", run_ts=RUN_TS)
    lines = [r.getMessage() for r in caplog.records if r.name == "ledgerline.batch"]
    assert len(lines) == 2
    assert "batch_date=2025-01-02" in lines[0] and "processed_records=2" in lines[0]
    assert "batch_date=2025-01-01" in lines[1] and "total_records=5" in lines[1]
