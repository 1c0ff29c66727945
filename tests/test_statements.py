"""Statements, samples, monthly overlap and customer history on made-up rows."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import statements
from ledgerline.plans import history
from ledgerline.sources import sinks

TXN_SCHEMA = "txn_id long, customer_id string, transaction_date timestamp, amount double"
CUSTOMER_SCHEMA = "customer_id string, customer_name string, active boolean, updated_at timestamp"


def _at(month, day=1):
    return datetime(2025, month, day, tzinfo=timezone.utc)


def test_quiet_months_repeat_the_balance(spark):
    rows = [
        (1, "C1", _at(1), 10.0), (2, "C1", _at(1, 31), -2.5), (3, "C1", _at(4), 0.1), (4, "C2", _at(3), -1.0),
        (5, "C1", _at(2), float("nan")), (6, "C1", _at(5), float("inf")), (7, None, _at(6), 1.0), (8, "C1", None, 1.0), (9, "C1", _at(2), None),
    ]
    names = spark.createDataFrame([("C1", "Ada")], "customer_id string, customer_name string")
    totals = statements.monthly_totals(spark.createDataFrame(rows, TXN_SCHEMA))
    found = {(r.customer_id, r.statement_month.month): tuple(r)[2:] for r in statements.customer_statements(totals, names).collect()}
    assert found == {
        ("C1", 1): ("Ada", 2, 0.0, 10.0, -2.5, 7.5), ("C1", 2): ("Ada", 0, 7.5, 0.0, 0.0, 7.5), ("C1", 3): ("Ada", 0, 7.5, 0.0, 0.0, 7.5),
        ("C1", 4): ("Ada", 1, 7.5, 0.1, 0.0, 7.6), ("C2", 3): (None, 1, 0.0, 0.0, -1.0, -1.0), ("C2", 4): (None, 0, -1.0, 0.0, 0.0, -1.0),
    }
    assert statements.customer_statements(totals.limit(0), names).count() == 0


def test_a_larger_sample_contains_the_smaller_one(spark):
    loaded = spark.range(5000).select(
        F.col("id").alias("txn_id"), F.lit("C1").alias("customer_id"), F.lit("Ada").alias("customer_name"),
        F.lit(_at(3)).alias("transaction_date"), F.lit(1.0).alias("amount"), F.when(F.col("id") < 3, "Gold").otherwise("Unknown").alias("customer_category"),
    )
    ids = lambda df: {(r.customer_category, r.txn_id, r.stratum_rows) for r in df.collect()}
    small, large = ids(statements.audit_sample(loaded, 5)), ids(statements.audit_sample(loaded.repartition(7), 40))
    assert small < large and (len(small), len(large)) == (8, 43)
    assert {r[2] for r in small} == {3, 4997}
    assert ids(statements.audit_sample(loaded, 5, seed="other")) != small


def test_overlap_of_large_months_is_close(spark):
    ids = spark.range(60_000).select(F.col("id").cast("string").alias("customer_id"), F.lit(1.0).alias("amount"), "id")
    busy = ids.withColumn("transaction_date", F.lit(_at(1))).unionByName(ids.where("id >= 20000").withColumn("transaction_date", F.lit(_at(2))))
    empty_name = spark.createDataFrame([("", 1.0, 0, _at(3))], "customer_id string, amount double, id long, transaction_date timestamp")
    found = {(r.month_a, r.month_b): r for r in statements.active_in_both_months(statements.monthly_customer_sketches(busy.unionByName(empty_name))).collect()}
    assert len(found) == 3
    both = found[date(2025, 1, 1), date(2025, 2, 1)]
    assert both.in_both == pytest.approx(40_000, abs=3000) and both.in_either == pytest.approx(60_000, abs=3000)


def test_customer_history_is_merged(spark):
    rows = [
        ("C1", "Ada", True, None), ("C1", "Ada", True, _at(1)), ("C1", "Ada B", True, _at(2)), ("C1", "Ada B", False, _at(2)),
        ("C1", "Ada", True, _at(3)), ("C2", None, None, _at(1)), ("C2", None, None, _at(4)), (None, "x", True, _at(1)),
    ]
    target = sinks.new_location(spark, "history")
    merge = lambda part: history.merge_customer_history(spark, spark.createDataFrame(part, CUSTOMER_SCHEMA), target)
    assert merge(rows[:2]) == 1
    assert merge(rows + rows) == 2
    assert merge(rows) == 0
    table = history.read_customer_history(spark, target)
    found = table.withColumns({c: F.month(c) for c in ("valid_from", "valid_to")}).orderBy("customer_id", "version").collect()
    assert [tuple(r) for r in found] == [
        ("C1", 1, "Ada", True, None, 2, False), ("C1", 2, "Ada B", True, 2, 3, False), ("C1", 3, "Ada", True, 3, None, True),
        ("C2", 1, None, None, 1, None, True),
    ]


def test_a_stopped_history_merge_is_finished(spark, monkeypatch):
    target = sinks.new_location(spark, "history")
    first, second = ([("C1", name, True, _at(month))] for name, month in (("Ada", 1), ("Ada B", 2)))
    history.merge_customer_history(spark, spark.createDataFrame(first, CUSTOMER_SCHEMA), target)
    with monkeypatch.context() as patched:
        publishing = history.save

        def stop(df, path, **options):
            if path == target:
                raise OSError("stopped")
            publishing(df, path, **options)

        patched.setattr(history, "save", stop)
        with pytest.raises(OSError):
            history.merge_customer_history(spark, spark.createDataFrame(second, CUSTOMER_SCHEMA), target)
    with pytest.raises(RuntimeError):
        history.read_customer_history(spark, target)
    history.merge_customer_history(spark, spark.createDataFrame([], CUSTOMER_SCHEMA), target)
    assert [r.customer_name for r in history.read_customer_history(spark, target).orderBy("version").collect()] == ["Ada", "Ada B"]
