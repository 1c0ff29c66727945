"""Load strategies beyond a full overwrite.

* ``load_by_day``: the job's rows partitioned by UTC transaction day; a run
  replaces only the days it writes (dynamic partition overwrite), so a rerun
  for one batch leaves other days alone.
* ``merge_by_txn_id``: upsert keyed by txn_id.  Later arrivals and
  corrections update rows, transactions that stop qualifying are removed,
  unchanged rows keep the time they were last written, so a repeated merge
  changes nothing.
* ``load_by_arrival``: incremental append of the rows that landed in an
  arrival window ``[since, until)``; the window end is recorded as the start
  of the next run.
* ``reconcile_daily_counts``: rows per day the job should load against the
  rows per day the target holds.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from ledgerline.config import DEFAULT_BATCH_DATE, OUTPUT_COLUMNS
from ledgerline.functions.dates import parse_batch_date, utc_date, utc_instant
from ledgerline.operators.enrich import project_output, run_instant
from ledgerline.operators.filters import filter_active, filter_positive_amount, scan_active_customers, scan_transactions
from ledgerline.operators.quality import observe_validity
from ledgerline.operators.skew import planned_join
from ledgerline.operators.versions import dedup_transactions
from ledgerline.plans.batch import BatchReport, enrich, process_transactions
from ledgerline.sources.sinks import (
    count_rows,
    is_loaded,
    mark_load,
    new_location,
    path_exists,
    read_loaded,
    save,
    unfinished_source,
)

MERGED_COLUMNS = ("txn_id",) + OUTPUT_COLUMNS

# What the partitioned targets hold.  A target without rows has no file to take the columns from.
_ENRICHED = (
    "customer_id string, customer_name string, transaction_date timestamp, amount double, "
    "customer_category string, processing_timestamp timestamp, status string"
)
BY_DAY_SCHEMA = f"{_ENRICHED}, txn_day date"
MERGED_SCHEMA = f"txn_id long, {BY_DAY_SCHEMA}"
ARRIVED_SCHEMA = f"txn_id long, ingested_at timestamp, {_ENRICHED}, arrived_since string"


def loaded_rows(
    transactions: DataFrame,
    customers: DataFrame,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    run_ts: datetime | None = None,
    hot_keys: Mapping[str, int] | None = None,
) -> DataFrame:
    """The rows the job loads for ``batch_date``, as a lazy plan."""
    start = parse_batch_date(batch_date)
    return process_transactions(
        scan_transactions(transactions, start),
        scan_active_customers(customers),
        start,
        run_ts=run_instant(run_ts),
        hot_keys=hot_keys,
    )


# ---------------------------------------------------------------------------
# Current customer version
# ---------------------------------------------------------------------------


def enrich_with_latest_customer(
    transactions: DataFrame,
    latest: DataFrame,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    run_ts: datetime | None = None,
    hot_keys: Mapping[str, int] | None = None,
) -> DataFrame:
    """The job's enrichment against one current row per customer.

    ``latest`` holds one row per customer id (see
    :func:`ledgerline.operators.versions.latest_customers`); only active ones
    join, so repeated or outdated customer rows neither multiply nor misfilter
    transactions.
    """
    start = parse_batch_date(batch_date)
    current = filter_active(latest).select("customer_id", "customer_name")
    return process_transactions(scan_transactions(transactions, start), current, start, run_ts, hot_keys)


# ---------------------------------------------------------------------------
# Partitioned loads
# ---------------------------------------------------------------------------


def load_by_day(
    spark: SparkSession,
    transactions: DataFrame,
    customers: DataFrame,
    target: str,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    run_ts: datetime | None = None,
    hot_keys: Mapping[str, int] | None = None,
) -> BatchReport:
    """Write the job's rows partitioned by ``txn_day``, replacing only the days written."""
    start = parse_batch_date(batch_date)
    instant = run_instant(run_ts)
    rows = loaded_rows(transactions, customers, start, instant, hot_keys).withColumn(
        "txn_day", utc_date("transaction_date")
    )
    # Rebalance by day before the partitioned write: each day's rows meet in few
    # tasks (few files per day instead of one per scan task), and adaptive
    # execution splits a day that holds a large share of the rows.
    observed, obs = observe_validity(rows.hint("rebalance", "txn_day"))
    mark_load(spark, target, "loading")
    save(observed, target, mode="overwrite", partition_by=["txn_day"], partition_overwrite="dynamic")
    mark_load(spark, target, "committed")
    m = obs.get
    invalid, processed = int(m.get("invalid_records", 0) or 0), int(m.get("processed_records", 0) or 0)
    return BatchReport(start.date(), invalid, processed, count_rows(spark, target, schema=BY_DAY_SCHEMA), target, instant)


def reconcile_daily_counts(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per UTC transaction day: rows the job should load and rows the target holds (0 when absent)."""
    src = expected.groupBy(utc_date("transaction_date").alias("txn_day")).agg(F.count(F.lit(1)).alias("source_rows"))
    tgt = loaded.groupBy(utc_date("transaction_date").alias("txn_day")).agg(F.count(F.lit(1)).alias("target_rows"))
    return src.join(tgt, "txn_day", "full_outer").select(
        "txn_day",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    )


# ---------------------------------------------------------------------------
# Merge by txn_id
# ---------------------------------------------------------------------------


def latest_active_customers(customers: DataFrame) -> DataFrame:
    """Among active customer rows, one per id: latest ``updated_at``, ties to the smallest name."""
    newest = F.coalesce(-F.unix_micros("updated_at"), F.lit(9223372036854775807))
    best = F.min(F.struct(newest.alias("k"), F.col("customer_name").alias("n"), "customer_name")).alias("v")
    return (
        filter_active(customers)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(best)
        .select("customer_id", F.col("v.customer_name").alias("customer_name"))
    )


def qualified_versions(
    arrivals: DataFrame,
    customers: DataFrame,
    batch_date: str | date | datetime,
    run_ts: datetime,
    hot_keys: Mapping[str, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(txn_ids seen in ``arrivals``, enriched current versions that qualify).

    The current versions are computed once and kept in the shared checkpoint
    folder, since both results and the merge built on them read them again.
    """
    current = dedup_transactions(arrivals).drop("ingested_at").checkpoint(eager=True)
    seen = current.select("txn_id")
    start = utc_instant(batch_date)
    candidates = filter_positive_amount(current.where(F.col("transaction_date") >= start))
    joined = planned_join(candidates, latest_active_customers(customers), "customer_id", hot_keys)
    enriched = enrich(joined, run_ts).select(*MERGED_COLUMNS)
    return seen, enriched


_BUSINESS = ("customer_id", "customer_name", "transaction_date", "amount", "customer_category", "status")


def merge_by_txn_id(
    spark: SparkSession,
    arrivals: DataFrame,
    customers: DataFrame,
    target: str,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    run_ts: datetime | None = None,
    hot_keys: Mapping[str, int] | None = None,
) -> int:
    """Merge the current versions of ``arrivals`` into ``target`` keyed by txn_id.

    Inserts new txn_ids, updates present ones, deletes those whose current
    version no longer qualifies, and leaves other rows as they are.  An
    updated row gets this merge's time only when one of its values changed,
    so repeating a merge changes nothing.

    The target is partitioned by ``txn_day``.  Only days with an inserted,
    changed or deleted row are rewritten.  Their rows are first written to the
    shared scratch folder and then published with dynamic partition overwrite;
    the load state names that folder meanwhile, so the next merge finishes a
    publication that was stopped before it does anything else.  A day left
    without rows keeps one marker row with a null txn_id, so its old files are
    replaced; :func:`read_merged` drops marker rows.  Returns the number of rows
    in the rebuilt days.
    """
    instant = run_instant(run_ts)
    if pending := unfinished_source(spark, target):
        _publish_days(spark, pending, target)
    seen, enriched = qualified_versions(arrivals, customers, batch_date, instant, hot_keys)
    enriched = enriched.withColumn("txn_day", utc_date("transaction_date"))
    if not is_loaded(spark, target):
        # Nothing stored yet: the qualifying versions are the whole table.
        return _write_days(spark, enriched, target)
    stored = read_loaded(spark, target, schema=MERGED_SCHEMA).select(*MERGED_COLUMNS, "txn_day").where(F.col("txn_id").isNotNull())
    old = [F.col(c).alias(f"__old_{c}") for c in (*_BUSINESS, "processing_timestamp", "txn_day")]
    again = stored.join(seen, "txn_id", "left_semi").select("txn_id", *old)
    compared = enriched.join(again, "txn_id", "full_outer")
    same = F.lit(True)
    for c in _BUSINESS:
        same = same & F.col(c).eqNullSafe(F.col(f"__old_{c}"))
    # Changed days: at most the days of the data's time span, so a small list.
    changed = compared.where(~same).select(F.explode(F.array("txn_day", "__old_txn_day")).alias("txn_day"))
    days = [r[0] for r in changed.where(F.col("txn_day").isNotNull()).distinct().collect()]
    if not days:
        return 0
    untouched = stored.where(F.col("txn_day").isin(days)).join(seen, "txn_id", "left_anti")
    kept_ts = F.when(same, F.col("__old_processing_timestamp")).otherwise(F.col("processing_timestamp"))
    updated = compared.where(F.col("txn_day").isin(days)).withColumn("processing_timestamp", kept_ts)
    rebuilt = untouched.unionByName(updated.select(*MERGED_COLUMNS, "txn_day"))
    empty_days = spark.createDataFrame([(d,) for d in days], "txn_day date").join(
        rebuilt.select("txn_day").distinct(), "txn_day", "left_anti"
    )
    markers = empty_days.select(*[F.lit(None).cast(enriched.schema[c].dataType).alias(c) for c in MERGED_COLUMNS], "txn_day")
    return _write_days(spark, rebuilt.unionByName(markers), target)


def _write_days(spark: SparkSession, rows: DataFrame, target: str) -> int:
    """Replace the ``txn_day`` partitions present in ``rows``; return the rows written (markers aside)."""
    source = new_location(spark, "rebuilt-days")
    obs = Observation()
    save(rows.observe(obs, F.count(F.col("txn_id")).alias("rows")), source, compression="zstd")
    _publish_days(spark, source, target)
    return int(obs.get.get("rows", 0) or 0)


def _publish_days(spark: SparkSession, source: str, target: str) -> None:
    """Replace the target's days by those in ``source``; repeating it changes nothing."""
    mark_load(spark, target, "loading", source)
    rows = spark.read.schema(MERGED_SCHEMA).parquet(source).hint("rebalance", "txn_day")
    save(rows, target, mode="overwrite", partition_by=["txn_day"], partition_overwrite="dynamic")
    mark_load(spark, target, "committed")


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: one row per txn_id, marker rows of emptied days left out."""
    return read_loaded(spark, target, schema=MERGED_SCHEMA).where(F.col("txn_id").isNotNull()).select(*MERGED_COLUMNS)


# ---------------------------------------------------------------------------
# Incremental load by arrival time
# ---------------------------------------------------------------------------

ARRIVAL_COLUMNS = ("txn_id", "ingested_at") + OUTPUT_COLUMNS
_PROGRESS_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("window_end", TimestampType())])


def progress_location(target: str) -> str:
    """Where the loaded arrival windows are recorded (hidden from readers of the target)."""
    return f"{target.rstrip('/')}/_progress"


def _loaded_windows(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, progress_location(target)):
        return spark.createDataFrame([], _PROGRESS_SCHEMA)
    return spark.read.schema(_PROGRESS_SCHEMA).json(progress_location(target))


def next_window_start(spark: SparkSession, target: str) -> datetime | None:
    """End of the last loaded window, or None before the first run."""
    # As microseconds: a collected timestamp would come back in this machine's own zone.
    last = _loaded_windows(spark, target).agg(F.max(F.unix_micros("window_end"))).first()[0]
    return None if last is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=last)


def _refuse_partial_repeat(spark: SparkSession, target: str, start: datetime, end: datetime) -> None:
    """Raise if a loaded window reaches into ``[start, end)`` that the new one would not replace as a whole."""
    overlaps = (F.col("window_start") < utc_instant(end)) & (F.col("window_end") > utc_instant(start))
    replaced = (F.col("window_start") == utc_instant(start)) & (F.col("window_end") <= utc_instant(end))
    if not _loaded_windows(spark, target).where(overlaps & ~replaced).isEmpty():
        raise ValueError(f"part of the window from {start} to {end} was loaded by a window with other borders; repeat that one")


def record_window(spark: SparkSession, target: str, start: datetime, end: datetime) -> None:
    """Record a window as done: its end is where the next one starts."""
    mark = spark.createDataFrame([(start, end)], _PROGRESS_SCHEMA)
    mark.coalesce(1).write.mode("append").json(progress_location(target))


def arrived_rows(
    transactions: DataFrame,
    customers: DataFrame,
    since: datetime,
    until: datetime,
    run_ts: datetime | None = None,
    hot_keys: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rows that landed in ``[since, until)`` with a date and a positive amount, enriched."""
    window = transactions.where(
        (F.col("ingested_at") >= utc_instant(since))
        & (F.col("ingested_at") < utc_instant(until))
        & F.col("transaction_date").isNotNull()
    )
    joined = planned_join(filter_positive_amount(window), scan_active_customers(customers), "customer_id", hot_keys)
    return project_output(enrich(joined, run_instant(run_ts)), ARRIVAL_COLUMNS)


def load_by_arrival(
    spark: SparkSession,
    transactions: DataFrame,
    customers: DataFrame,
    target: str,
    until: str | date | datetime,
    since: str | date | datetime | None = None,
    run_ts: datetime | None = None,
    hot_keys: Mapping[str, int] | None = None,
) -> tuple[datetime, datetime]:
    """Add the rows that landed since the last run (or ``since``) up to ``until``.

    The window start comes from the recorded progress when ``since`` is not
    given.  Every window is a partition of its own (``arrived_since``), which a
    repeated run replaces, so a run stopped before it recorded ``until`` as the next
    start doubles nothing.  A window that covers only part of one already loaded is
    refused, since it would lose or double the other rows.  Returns the window loaded.
    """
    start = parse_batch_date(since) if since is not None else next_window_start(spark, target)
    if start is None:
        raise ValueError("no recorded window: give since for the first run")
    start = parse_batch_date(start)
    end = parse_batch_date(until)
    if end < start:
        raise ValueError("until is before the window start")
    _refuse_partial_repeat(spark, target, start, end)
    rows = arrived_rows(transactions, customers, start, end, run_ts, hot_keys)
    name = start.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    mark_load(spark, target, "loading")
    save(rows.withColumn("arrived_since", F.lit(name)), target, "overwrite", partition_by=["arrived_since"], partition_overwrite="dynamic")
    mark_load(spark, target, "committed")
    record_window(spark, target, start, end)
    return start, end


def read_arrived(spark: SparkSession, target: str) -> DataFrame:
    """The rows that all arrival windows have loaded."""
    return read_loaded(spark, target, schema=ARRIVED_SCHEMA).drop("arrived_since")
