from datetime import datetime, timezone

from ledgerline.plans import recovery
from ledgerline.sources.sinks import new_location, read_loaded, save

TXN = "txn_id long, customer_id string, transaction_date timestamp, amount double, ingested_at timestamp"
CUSTOMER = "customer_id string, customer_name string, active boolean, updated_at timestamp"


def _day(day, month=1):
    return datetime(2025, month, day, tzinfo=timezone.utc)


def test_each_transaction_meets_the_version_in_force(spark):
    # Made-up customers: one renamed, one deactivated, one whose versions are all later.
    customers = spark.createDataFrame(
        [("A", "old", True, None), ("A", "new", True, _day(10)), ("A", "new", True, _day(10)), ("B", "b", True, _day(1)),
         ("B", "b", False, _day(10)), ("C", "c", True, _day(20)), ("C", "c2", False, _day(25))],
        CUSTOMER,
    )
    rows = [(k, c, _day(d), float(k), _day(28)) for k, (c, d) in enumerate([("A", 9), ("A", 10), ("A", 11), ("B", 9), ("B", 10), ("C", 2), ("D", 2)], 1)]
    found = recovery.enrich_as_of_transaction(spark.createDataFrame(rows, TXN), customers).collect()
    assert sorted((r.amount, r.customer_name) for r in found) == [(1, "old"), (2, "new"), (3, "new"), (4, "b"), (6, "c")]


def test_exports_go_on_where_the_last_one_ended(spark):
    customers = spark.createDataFrame([("A", "a", True, _day(1))], CUSTOMER)
    rows = [(1, "A", _day(2), 5.0, _day(3)), (1, "A", _day(2), 6.0, _day(13)), (2, "A", _day(2), 1.0, _day(3)),
            (2, "A", _day(2), -1.0, _day(13)), (3, "A", _day(12), 7.0, _day(13)), (3, "A", _day(12), 8.0, _day(23)), (4, "A", _day(2), 4.0, _day(3))]
    txns, exports = spark.createDataFrame(rows, TXN), new_location(spark, "exports")
    first = recovery.export_changes(spark, txns, customers, exports, _day(20), since=_day(10))
    assert sorted((r.txn_id, r.change, r.amount, r.previous_amount) for r in read_loaded(spark, first).collect()) == [
        (1, "update", 6.0, 5.0), (2, "delete", None, 1.0), (3, "insert", 7.0, None)]
    second = recovery.export_changes(spark, txns, customers, exports, _day(30))
    assert [(r.txn_id, r.change) for r in read_loaded(spark, second).collect()] == [(3, "update")]
    third = recovery.export_changes(spark, txns, customers, exports, _day(30))
    assert read_loaded(spark, third).count() == 0


def test_repairs_load_once_even_after_a_stop(spark, monkeypatch):
    customers = spark.createDataFrame([("C001", "Kim", True, _day(1))], CUSTOMER)
    held = [(1, " c001 ", _day(2), 5.0, _day(3), "unknown_customer"), (2, "c001", _day(2), -5.0, _day(3), "unknown_customer"),
            (3, "X", _day(2), 5.0, _day(3), "unknown_customer"), (4, None, _day(2), 5.0, _day(3), "null_customer_id")]
    target, quarantine = new_location(spark, "target"), new_location(spark, "quarantine")
    recovery.start_quarantine(spark.createDataFrame(held, TXN + ", reason string"), quarantine)
    loaded = recovery.enrich_as_of_transaction(spark.createDataFrame([(9, "C001", _day(2), 9.0, _day(3))], TXN), customers)
    save(loaded, target)

    def stop_before_quarantine(df, path, mode):
        if path.endswith("/v1"):
            raise RuntimeError("stopped")
        save(df, path, mode)

    with monkeypatch.context() as patched:
        patched.setattr(recovery, "save", stop_before_quarantine)
        try:
            recovery.repair_quarantine(spark, quarantine, customers, target)
        except RuntimeError:
            pass
    for _ in range(2):
        recovery.repair_quarantine(spark, quarantine, customers, target)
        assert sorted((r.customer_id, r.amount, r.customer_category) for r in read_loaded(spark, target).collect()) == [("C001", 5.0, "Gold"), ("C001", 9.0, "Gold")]
        kept = recovery.read_quarantine(spark, quarantine)
        assert sorted((r.txn_id, r.customer_id) for r in kept.collect()) == [(2, "c001"), (3, "X"), (4, None)]


def test_nothing_is_restored_without_a_successful_run(spark):
    runs = spark.createDataFrame([], "run_id long, batch_date string, write_mode string, status string, started_at timestamp, ended_at timestamp")
    txns = spark.createDataFrame([(1, "A", _day(2), 5.0, _day(3))], TXN)
    customers = spark.createDataFrame([("A", "a", True, _day(1))], CUSTOMER)
    assert recovery.restored_rows(runs, txns, customers, _day(30)).count() == 0
