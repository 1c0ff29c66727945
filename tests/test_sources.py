"""Sources and sinks: file targets with save modes and completion markers, JDBC on embedded Derby."""

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.sources import sinks
from ledgerline.sources.tables import read_customers, read_transactions, scan_parquet, table_path
from tests.frames import Rows, assert_same_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _rows(df):
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _derby_url() -> str:
    # In-memory Derby inside the Spark JVM: visible to this process only.
    return f"jdbc:derby:memory:ledgerline_test_{uuid.uuid4().hex};create=true"


def test_parquet_round_trip_keeps_rows_and_types(spark, sf001):
    feed = read_transactions(spark, sf001)
    target = sinks.new_location(spark, "copy")
    sinks.write_parquet(feed, target)
    back = sinks.read_loaded(spark, target)
    assert back.schema == feed.schema
    assert_same_rows(_rows(back), _rows(feed))
    files = [r.path for r in spark.read.format("binaryFile").load(target).select("path").collect()]
    assert files and all(p.endswith(".snappy.parquet") for p in files)


def test_scan_parquet_by_uri(spark, sf001):
    by_uri = scan_parquet(spark, "file://" + table_path(sf001, "transaction_log"))
    assert by_uri.count() == read_transactions(spark, sf001).count()


def test_save_modes(spark, sf001):
    custs = read_customers(spark, sf001)
    active = custs.where("active")
    target = sinks.new_location(spark, "modes")
    sinks.save(custs, target, "append")
    sinks.save(active, target, "append")
    assert sinks.count_rows(spark, target) == custs.count() + active.count()
    sinks.save(active, target, "overwrite")
    assert sinks.count_rows(spark, target) == active.count()
    sinks.save(custs, target, "ignore")
    assert sinks.count_rows(spark, target) == active.count()
    with pytest.raises(Exception):
        sinks.save(custs, target, "errorifexists")
    with pytest.raises(ValueError):
        sinks.save(custs, target, "upsert")


def test_missing_or_stopped_target_is_not_loaded(spark, sf001):
    missing = sinks.new_location(spark, "never_written")
    assert not sinks.is_loaded(spark, missing)
    with pytest.raises(RuntimeError):
        sinks.read_loaded(spark, missing)
    target = sinks.new_location(spark, "stopped")
    failing = read_transactions(spark, sf001).repartition(4).where(
        F.when(F.spark_partition_id() == 1, F.raise_error(F.lit("stop"))).otherwise(F.lit(True))
    )
    with pytest.raises(Exception):
        sinks.save(failing, target, "overwrite")
    assert not sinks.is_loaded(spark, target)


def test_load_state_marks(spark, sf001):
    target = sinks.new_location(spark, "marked")
    sinks.save(read_customers(spark, sf001), target, "overwrite")
    sinks.mark_load(spark, target, "loading")
    assert not sinks.is_loaded(spark, target)
    sinks.mark_load(spark, target, "committed")
    assert sinks.is_loaded(spark, target)
