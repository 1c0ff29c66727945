"""Profiles, key coverage and versions on small hand-built rows with odd values."""

from datetime import datetime

from pyspark.sql import functions as F

from ledgerline.operators import profile, skew, versions

TXN = "txn_id long, customer_id string, transaction_date timestamp, amount double, ingested_at timestamp"
CUST = "customer_id string, customer_name string, active boolean, updated_at timestamp"
T0 = datetime(2025, 1, 1, 12, 0)

# Customers invented for the test: repeated versions, a null id, null names.
CUSTOMERS = [
    ("C001", "Ann", True, datetime(2024, 1, 1)),
    ("C001", "Ann B", False, datetime(2024, 6, 1)),
    ("C002", None, True, datetime(2024, 3, 1)),
    ("C002", "Bo", True, datetime(2024, 3, 1)),
    ("C003", "Cy", None, None),
    (None, "Nobody", True, datetime(2024, 1, 1)),
]
# Transactions invented for the test: padded, lower-case and tabbed ids, a null id, unknown ids.
TRANSACTIONS = [
    (1, "C001", T0, 10.0, datetime(2025, 1, 1, 12, 5)),
    (2, " C001 ", T0, 5.0, datetime(2025, 1, 3, 12, 0)),
    (3, "c002", None, 7.0, datetime(2025, 1, 2)),
    (4, "\tc003", T0, None, datetime(2025, 1, 1, 11, 0)),
    (5, "X9", T0, 1.0, datetime(2025, 1, 1, 13, 0)),
    (6, "X9", datetime(2025, 1, 2), 2.0, datetime(2025, 1, 2, 1, 0)),
    (7, None, T0, 3.0, datetime(2025, 1, 1, 12, 1)),
]


def test_near_matches_and_orphans(spark):
    txns, custs = spark.createDataFrame(TRANSACTIONS, TXN), spark.createDataFrame(CUSTOMERS, CUST)
    near = {r.customer_id: (r.matched_id, r.row_count) for r in profile.near_match_customer_ids(txns, custs).collect()}
    assert near == {" C001 ": ("C001", 1), "c002": ("C002", 1), "\tc003": ("C003", 1)}
    orphans = {r.customer_id: (r.row_count, r.first_seen, r.last_seen) for r in profile.orphan_customer_ids(txns, custs).collect()}
    assert orphans == {
        " C001 ": (1, T0, T0),
        "c002": (1, None, None),
        "\tc003": (1, T0, T0),
        "X9": (2, T0, datetime(2025, 1, 2)),
    }


def test_late_arrivals_with_negative_delay(spark):
    txns = spark.createDataFrame(TRANSACTIONS, TXN)
    got = {r.txn_day: (r.total_rows, r.late_rows, r.max_delay_seconds) for r in profile.late_arrivals(txns).collect()}
    assert got[datetime(2025, 1, 1).date()] == (5, 1, 2 * 86400)
    assert got[datetime(2025, 1, 2).date()] == (1, 0, 3600)
    only_early = spark.createDataFrame([TRANSACTIONS[3]], TXN)
    assert profile.late_arrivals(only_early).first().max_delay_seconds == -3600


def test_latest_and_duplicate_customers(spark):
    custs = spark.createDataFrame(CUSTOMERS, CUST)
    latest = {r.customer_id: (r.customer_name, r.active) for r in versions.latest_customers(custs).collect()}
    assert latest == {"C001": ("Ann B", False), "C002": (None, True), "C003": ("Cy", None)}
    dups = {r.customer_id: (r.row_count, r.active_rows, r.distinct_names) for r in versions.duplicate_customers(custs).collect()}
    assert dups == {"C001": (2, 1, 2), "C002": (2, 2, 1)}


def test_activity_counts_and_null_profile(spark):
    custs = spark.createDataFrame(CUSTOMERS, CUST)
    counts = {r.active: (r.row_count, r.distinct_ids) for r in profile.customer_activity_counts(custs).collect()}
    assert counts == {True: (4, 2), False: (1, 1), None: (1, 1)}
    nulls = {(r.table_name, r.column_name): (r.total_rows, r.null_rows) for r in profile.null_profile({"c": custs}).collect()}
    assert nulls == {("c", "customer_id"): (6, 1), ("c", "customer_name"): (6, 1), ("c", "active"): (6, 1), ("c", "updated_at"): (6, 1)}
    empty = profile.null_profile({"e": custs.limit(0)}).collect()
    assert all(r.null_share == 0.0 and r.total_rows == 0 for r in empty)


def test_hot_key_report_keeps_null_group(spark):
    txns = spark.createDataFrame(TRANSACTIONS, TXN)
    report = {r.customer_id: r.row_count for r in skew.hot_key_report(txns, min_share=0.14).collect()}
    assert report == {"X9": 2, "C001": 1, " C001 ": 1, "c002": 1, "\tc003": 1, None: 1}


def test_versions_of_transactions(spark):
    rows = [
        (1, "C1", T0, 5.0, datetime(2025, 1, 2)),
        (1, "C1", T0, 5.0, datetime(2025, 1, 2)),
        (1, "C1", T0, None, datetime(2025, 1, 3)),
        (1, "C1", T0, 8.0, datetime(2025, 1, 3)),
        (2, "C2", T0, 1.0, datetime(2025, 1, 2)),
    ]
    df = spark.createDataFrame(rows, TXN)
    current = {r.txn_id: r.amount for r in versions.dedup_transactions(df).collect()}
    assert current == {1: 8.0, 2: 1.0}
    dups = versions.exact_duplicates(df).collect()
    assert [(r.txn_id, r.copies) for r in dups] == [(1, 2)]
    conflict = versions.conflicting_versions(df).collect()
    assert [(r.txn_id, r.versions, r.first_amount, r.current_amount) for r in conflict] == [(1, 3, 5.0, 8.0)]
    assert df.where(F.col("txn_id") == 2).count() == 1
