"""Correcting and rebuilding what was loaded.

* ``enrich_as_of_transaction``: each transaction with the customer version in force when it happened.
* ``export_changes``: what changed in the merged target between two instants, for a downstream step.
* ``repair_quarantine``: quarantined rows whose customer id is only misspelled in case or outer spaces are loaded.
* ``restored_rows``: the target as the successful runs of the run log left it at an instant.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_BATCH_DATE
from ledgerline.functions.dates import as_instants, batch_start, parse_batch_date, utc_instant
from ledgerline.functions.keys import id_normal_form
from ledgerline.operators.enrich import lookup_category, project_output, run_instant
from ledgerline.operators.filters import filter_active, filter_positive_amount, scan_active_customers, scan_transactions
from ledgerline.operators.quality import LOADED, classify_transactions
from ledgerline.operators.runlog import distinct_runs
from ledgerline.operators.skew import planned_join
from ledgerline.operators.versions import customer_periods
from ledgerline.plans.batch import enrich
from ledgerline.plans.loads import latest_active_customers, next_window_start, record_window
from ledgerline.sources.sinks import is_loaded, read_loaded, save


def enrich_as_of_transaction(
    transactions: DataFrame,
    customers: DataFrame,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    run_ts: datetime | None = None,
    hot_keys: Mapping[str, int] | None = None,
) -> DataFrame:
    """The job's rows with the customer version in force at ``transaction_date``; inactive ones drop.

    Periods of a customer don't overlap, so a transaction meets one version and is never multiplied.
    """
    periods = filter_active(customer_periods(customers)).drop("active")
    joined = planned_join(scan_transactions(transactions, batch_date), periods, "customer_id", hot_keys)
    when = F.col("transaction_date")
    in_force = (F.col("valid_from").isNull() | (F.col("valid_from") <= when)) & (F.col("valid_to").isNull() | (when < F.col("valid_to")))
    return project_output(enrich(joined.where(in_force), run_instant(run_ts)))


# ---------------------------------------------------------------------------
# Changes of the merged target
# ---------------------------------------------------------------------------


def target_changes(
    transactions: DataFrame,
    customers: DataFrame,
    since: str | date | datetime,
    until: str | date | datetime,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    hot_keys: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rows inserted, updated and deleted in the target merged by txn_id between two instants of arrival.

    Both states come from one pass over the feed; only transactions with another version at ``until`` than at
    ``since`` reach the customer join.
    """
    version = F.struct("ingested_at", "amount", "transaction_date", "customer_id")
    state = {name: F.max(F.when(F.col("ingested_at") < utc_instant(at), version)).alias(name) for name, at in (("old", since), ("new", until))}
    last = max(parse_batch_date(since), parse_batch_date(until))
    arrived = as_instants(transactions, "transaction_date").where((F.col("ingested_at") < F.lit(last)) & F.col("txn_id").isNotNull())
    versions = arrived.repartition("txn_id").groupBy("txn_id").agg(*state.values())
    moved = versions.where(~F.col("old").eqNullSafe(F.col("new")))
    sides = F.array(*[F.struct(F.lit(name).alias("side"), F.col(name).alias("v")) for name in state])
    candidates = moved.select("txn_id", F.inline(sides)).select("txn_id", "side", "v.customer_id", "v.transaction_date", "v.amount")
    qualified = filter_positive_amount(candidates.where(F.col("transaction_date") >= utc_instant(batch_date)))
    joined = lookup_category(planned_join(qualified, latest_active_customers(customers), "customer_id", hot_keys))
    row = F.struct("customer_id", "customer_name", "transaction_date", "amount", "customer_category")
    old, new = F.col("old"), F.col("new")
    return (
        joined.groupBy("txn_id")
        .agg(*[F.max(F.when(F.col("side") == name, row)).alias(name) for name in state])
        .where(~old.eqNullSafe(new))
        .select(
            "txn_id",
            F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update").alias("change"),
            "new.*",
            F.col("old.amount").alias("previous_amount"),
        )
    )


def export_changes(
    spark: SparkSession,
    transactions: DataFrame,
    customers: DataFrame,
    exports: str,
    until: str | date | datetime,
    since: str | date | datetime | None = None,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    hot_keys: Mapping[str, int] | None = None,
) -> str:
    """Write the changes since the last export (or ``since``) to a folder of their own and return it.

    ``until`` is recorded as the next export's start once the rows are complete, so a stopped export is
    simply repeated and replaces its own folder.
    """
    start = parse_batch_date(since) if since is not None else next_window_start(spark, exports)
    if start is None:
        raise ValueError("no recorded export: give since for the first one")
    end = parse_batch_date(until)
    folder = f"{exports.rstrip('/')}/since-{parse_batch_date(start):%Y%m%dT%H%M%S.%f}"
    save(target_changes(transactions, customers, start, end, batch_date, hot_keys), folder, "overwrite")
    record_window(spark, exports, start, end)
    return folder


# ---------------------------------------------------------------------------
# Quarantine repair
# ---------------------------------------------------------------------------


def start_quarantine(rows: DataFrame, quarantine: str) -> None:
    """Write the first version of a quarantine table."""
    save(rows, f"{quarantine}/v0", "errorifexists")


def _last_version(spark: SparkSession, quarantine: str) -> int:
    n = 0
    while is_loaded(spark, f"{quarantine}/v{n + 1}"):
        n += 1
    return n


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rows that are in quarantine now."""
    return read_loaded(spark, f"{quarantine}/v{_last_version(spark, quarantine)}")


def repair_quarantine(
    spark: SparkSession,
    quarantine: str,
    customers: DataFrame,
    target: str,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    run_ts: datetime | None = None,
    hot_keys: Mapping[str, int] | None = None,
) -> None:
    """Load rows whose unknown customer id is known in its normal form, and keep the others in quarantine.

    Which rows are repaired, and when, is written down first.  After a stop the next call goes on from there: it
    appends them unless the target holds rows of that instant, then writes the next version of the quarantine.
    """
    n = _last_version(spark, quarantine)
    decided = f"{quarantine}/repair{n}"
    if not is_loaded(spark, decided):
        held = read_loaded(spark, f"{quarantine}/v{n}").withColumn("stored_id", F.col("customer_id"))
        renamed = held.withColumn("customer_id", F.when(F.col("reason") == "unknown_customer", id_normal_form("customer_id")))
        checked = classify_transactions(renamed, filter_active(customers), batch_date, hot_keys=hot_keys, output="outcome")
        save(checked.withColumn("repaired_at", F.lit(run_instant(run_ts))), decided, "overwrite")
    checked = read_loaded(spark, decided)
    repaired = checked.where(F.col("outcome") == LOADED)
    instant = checked.agg(F.max("repaired_at")).scalar()
    if read_loaded(spark, target).where(F.col("processing_timestamp") == instant).isEmpty() and not repaired.isEmpty():
        known = repaired.select("customer_id", "transaction_date", "amount", "repaired_at")
        joined = planned_join(known, scan_active_customers(customers), "customer_id", hot_keys)
        save(project_output(enrich(joined).withColumn("processing_timestamp", F.col("repaired_at"))), target, "append")
    rest = checked.where(F.col("outcome") != LOADED).withColumn("customer_id", F.col("stored_id"))
    save(rest.drop("stored_id", "outcome", "repaired_at"), f"{quarantine}/v{n + 1}", "overwrite")


# ---------------------------------------------------------------------------
# Restoring the target from the run log
# ---------------------------------------------------------------------------


def effective_runs(runs: DataFrame, as_of: str | date | datetime) -> DataFrame:
    """(batch_start, started_at) of the successful runs whose rows the target holds at ``as_of``:
    the last overwrite and the appends after it, in order of ``ended_at`` and run_id."""
    done = (
        distinct_runs(runs)
        .select(
            batch_start("batch_date").alias("batch_start"),
            "started_at",
            F.upper("write_mode").alias("mode"),
            F.upper("status").alias("status"),
            F.struct("ended_at", "run_id").alias("turn"),
        )
        .where(
            (F.col("status") == "SUCCEEDED")
            & F.col("mode").isin("OVERWRITE", "APPEND")
            & F.col("batch_start").isNotNull()
            & (F.col("turn.ended_at") <= utc_instant(as_of))
        )
    )
    last_overwrite = done.where(F.col("mode") == "OVERWRITE").agg(F.max("turn")).scalar()
    return done.where(F.coalesce(F.col("turn") >= last_overwrite, F.lit(True))).select("batch_start", "started_at")


def restored_rows(
    runs: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    as_of: str | date | datetime,
    hot_keys: Mapping[str, int] | None = None,
) -> DataFrame:
    """The target's rows at ``as_of``, replayed from the run log in one pass over the feed.

    Each transaction is joined once and then repeated for every run that wrote it.  The list of runs since the
    last overwrite goes to all tasks: a few bytes for each run, of which the target holds a whole load.
    """
    replayed = effective_runs(runs, as_of).agg(F.collect_list(F.struct("batch_start", "started_at"))).scalar()
    wrote = F.filter("runs", lambda r: (r["batch_start"] <= F.col("transaction_date")) & (F.col("ingested_at") < r["started_at"]))
    rows = filter_positive_amount(as_instants(transactions, "transaction_date")).withColumn("runs", replayed)
    written = rows.select("customer_id", "transaction_date", "amount", wrote.alias("runs")).where(F.size("runs") > 0)
    joined = planned_join(written, scan_active_customers(customers), "customer_id", hot_keys)
    each = joined.withColumn("run", F.explode("runs"))
    return project_output(enrich(each).withColumn("processing_timestamp", F.col("run.started_at")))
