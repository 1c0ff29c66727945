"""Jobs over a folder of input tables.

Each function takes a SparkSession and the folder that holds the job's
tables (``transaction_log``, ``customers``, ``job_runs``, one Parquet
location each) and returns a DataFrame.  Loads write to new folders under the
session's shared checkpoint directory and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_BATCH_DATE, PROCESSED_TABLE, TRANSACTION_COLUMNS
from ledgerline.operators import (
    enrich,
    filters,
    history,
    layout,
    profile,
    quality,
    reports,
    runlog,
    segments,
    skew,
    statements,
    timeline,
    versions,
)
from ledgerline.functions.dates import parse_batch_date, utc_instant
from ledgerline.plans import batch, history as customer_versions, loads, recovery
from ledgerline.sources import sinks, tables


_TXN_REST = tuple(c for c in TRANSACTION_COLUMNS if c != "customer_id")


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_transactions(spark, tables_dir), tables.read_customers(spark, tables_dir)


# ---------------------------------------------------------------------------
# Extracts and filters
# ---------------------------------------------------------------------------


def scan_transactions(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Incremental extract: customer_id, transaction_date and amount of every row on or after ``batch_date`` with a positive amount."""
    return filters.scan_transactions(tables.read_transactions(spark, tables_dir), batch_date)


def scan_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension extract: id and name of every active customer row, repeats kept."""
    return filters.scan_active_customers(tables.read_customers(spark, tables_dir))


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction feed read from its Parquet location with the stored schema."""
    return tables.scan_parquet(spark, tables.table_path(tables_dir, "transaction_log"))


def filter_since(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Transactions on or after ``batch_date`` (00:00 UTC, inclusive); null dates drop."""
    return filters.filter_since(tables.read_transactions(spark, tables_dir), batch_date)


def filter_positive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with a positive amount; zero, negative and null drop."""
    return filters.filter_positive_amount(tables.read_transactions(spark, tables_dir))


def filter_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows flagged active; false and unknown flags drop."""
    return filters.filter_active(tables.read_customers(spark, tables_dir))


# ---------------------------------------------------------------------------
# Row-level enrichment steps on the feed
# ---------------------------------------------------------------------------


def flag_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with ``is_valid`` 1 when its amount is present, else 0."""
    return quality.flag_valid(tables.read_transactions(spark, tables_dir))


def stamp_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with the constant status ``PROCESSED``."""
    return enrich.stamp_status(tables.read_transactions(spark, tables_dir))


def stamp_time(spark: SparkSession, tables_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Every transaction with one shared ``processing_timestamp`` (``run_ts`` when pinned)."""
    return enrich.stamp_time(tables.read_transactions(spark, tables_dir), run_ts)


def lookup_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its customer tier from the fixed mapping (Unknown otherwise)."""
    return enrich.lookup_category(tables.read_transactions(spark, tables_dir))


def udf_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tier lookup done by a user rule over a mapping shared with all workers."""
    return enrich.udf_category(tables.read_transactions(spark, tables_dir))


def join_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All transactions joined to all customer rows (any active flag) on exact customer_id.

    The customer side is broadcast when its measured size is under the
    session's broadcast limit; otherwise the join shuffles with hot keys
    spread over salt buckets.
    """
    txns, custs = _inputs(spark, tables_dir)
    plan = batch.resolve_skew(txns, custs, "auto")
    joined = skew.planned_join(txns, custs, "customer_id", plan)
    return joined.select("customer_id", *_TXN_REST, "customer_name", "active", "updated_at")


def salted_join_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions joined to active customers in a shuffle join on (customer_id, salt).

    Every hot key is split over its salt buckets, each bucket a separate
    shuffle partition, so no single task joins all rows of a hot key.
    """
    txns, custs = _inputs(spark, tables_dir)
    active = filters.scan_active_customers(custs)
    hot = batch.detect_hot_keys(txns)
    joined = skew.salted_join(txns, active, "customer_id", hot, hint="shuffle_hash")
    return joined.select("customer_id", *_TXN_REST, "customer_name")


# ---------------------------------------------------------------------------
# Layout
# ---------------------------------------------------------------------------


def salt_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with a deterministic salt ``<customer_id>_<0..9>`` to spread hot keys."""
    return layout.salt_key(tables.read_transactions(spark, tables_dir))


def repartition_salted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed hash-partitioned 16 ways by its salt; rows unchanged."""
    return layout.repartition_salted(tables.read_transactions(spark, tables_dir))


def coalesce_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed merged into at most four partitions without a shuffle; rows unchanged."""
    return layout.coalesce_output(tables.read_transactions(spark, tables_dir))


def cache_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feed inside a cached block, then read the target back after the block."""
    target = sinks.new_location(spark, "cached_copy")
    with layout.cache_scope(tables.read_transactions(spark, tables_dir)) as cached:
        cached.agg(F.count(F.lit(1))).first()
        sinks.write_parquet(cached, target)
    return sinks.read_loaded(spark, target)


# ---------------------------------------------------------------------------
# Skew reports
# ---------------------------------------------------------------------------


def hot_key_report(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``min_share`` of all transaction rows (null ids as one group)."""
    return skew.hot_key_report(tables.read_transactions(spark, tables_dir), "customer_id", min_share)


def approx_hot_keys(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Heavy customer ids from one bounded-memory pass, with over-estimates of their row counts."""
    return skew.approx_hot_keys(tables.read_transactions(spark, tables_dir), "customer_id", min_share)


# ---------------------------------------------------------------------------
# The job
# ---------------------------------------------------------------------------


def process_transactions(
    spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE, run_ts: datetime | None = None
) -> DataFrame:
    """The transform on all transactions (no amount filter) and the active customers."""
    return process_and_count(spark, tables_dir, batch_date, run_ts)[0]


def process_and_count(
    spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE, run_ts: datetime | None = None
) -> tuple[DataFrame, Observation]:
    """The transform's rows, and its counters ``invalid_records`` and ``processed_records``.

    The counters are taken over exactly the returned rows, by the first action on them.
    """
    parse_batch_date(batch_date)
    txns, custs = _inputs(spark, tables_dir)
    active = filters.scan_active_customers(custs)
    plan = batch.resolve_skew(txns, active, "auto")
    rows = batch.process_transactions(
        txns, active, batch_date, run_ts=run_ts or datetime.now(timezone.utc), hot_keys=plan
    )
    return quality.observe_validity(rows)


def project_output(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """The enriched rows while they still carry working columns, reduced to the seven output columns."""
    txns, custs = _inputs(spark, tables_dir)
    active = filters.filter_active(custs.select("customer_id", "customer_name", "active"))
    joined = skew.planned_join(txns, active, "customer_id", batch.resolve_skew(txns, active, "auto"))
    working = layout.salt_key(quality.flag_valid(filters.filter_since(joined, batch_date)))
    return enrich.project_output(batch.enrich(working, datetime.now(timezone.utc)))


def count_validity(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Invalid (null amount) and processed (amount present) rows of the transform's output."""
    return quality.count_validity(process_transactions(spark, tables_dir, batch_date))


def run_batch_into(
    spark: SparkSession, tables_dir: str, target: str, batch_date: str = DEFAULT_BATCH_DATE, mode: str = "overwrite"
) -> batch.BatchReport:
    """Run the whole job over a tables folder into ``target`` and return its counters.

    A malformed date is rejected before any input is opened.
    """
    parse_batch_date(batch_date)
    txns, custs = _inputs(spark, tables_dir)
    return batch.run_batch(spark, txns, custs, target, batch_date, mode=mode)


def run_batch(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Run the whole job into a new ``processed_transactions`` target and read it back."""
    target = sinks.new_location(spark, PROCESSED_TABLE)
    run_batch_into(spark, tables_dir, target, batch_date)
    return sinks.read_loaded(spark, target)


def run_batch_report(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """The counters of one run of the job."""
    target = sinks.new_location(spark, PROCESSED_TABLE)
    report = run_batch_into(spark, tables_dir, target, batch_date)
    return batch.report_frame(spark, [report])


def count_written(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Load the job's rows into a new target, then count what the target holds."""
    target = sinks.new_location(spark, PROCESSED_TABLE)
    run_batch_into(spark, tables_dir, target, batch_date)
    return sinks.count_written(spark, target)


def run_batch_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs appended into one new target: 2025-03-01, then 2025-01-01."""
    target = sinks.new_location(spark, PROCESSED_TABLE)
    run_batch_into(spark, tables_dir, target, "2025-03-01", mode="append")
    run_batch_into(spark, tables_dir, target, "2025-01-01", mode="append")
    return sinks.read_loaded(spark, target)


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


def sink_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customers written to a new target, the active ones appended, read back."""
    custs = tables.read_customers(spark, tables_dir)
    target = sinks.new_location(spark, "customers_copy")
    sinks.save(custs, target, mode="append")
    sinks.save(filters.filter_active(custs), target, mode="append")
    return sinks.read_loaded(spark, target)


def sink_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customers written to a new target, overwritten by the active ones, read back."""
    custs = tables.read_customers(spark, tables_dir)
    target = sinks.new_location(spark, "customers_copy")
    sinks.save(custs, target, mode="overwrite")
    sinks.save(filters.filter_active(custs), target, mode="overwrite")
    return sinks.read_loaded(spark, target)


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed written as Snappy Parquet to a new folder and read back."""
    target = sinks.new_location(spark, "transaction_log_copy")
    sinks.write_parquet(tables.read_transactions(spark, tables_dir), target)
    return sinks.read_loaded(spark, target)


# ---------------------------------------------------------------------------
# Versions and duplicates
# ---------------------------------------------------------------------------


def current_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every transaction (latest arrival)."""
    return versions.dedup_transactions(tables.read_transactions(spark, tables_dir))


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every transaction: latest arrival wins, repeats collapse."""
    return current_transactions(spark, tables_dir)


def exact_duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once, identical in every column, with their number of copies."""
    return versions.exact_duplicates(tables.read_transactions(spark, tables_dir))


def conflicting_transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that arrived in two or more versions, with first and current amounts."""
    return versions.conflicting_versions(tables.read_transactions(spark, tables_dir))


def latest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per customer id: the latest version."""
    return versions.latest_customers(tables.read_customers(spark, tables_dir))


def duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids with more than one row, which multiply transactions in the join."""
    return versions.duplicate_customers(tables.read_customers(spark, tables_dir))


# ---------------------------------------------------------------------------
# Profiles and key coverage
# ---------------------------------------------------------------------------


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and nulls per column of the feed and of the customer dimension."""
    txns, custs = _inputs(spark, tables_dir)
    return profile.null_profile({"transaction_log": txns, "customers": custs})


def customer_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct ids of the customer dimension per ``active`` value."""
    return profile.customer_activity_counts(tables.read_customers(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, max_delay_seconds: int = 86_400) -> DataFrame:
    """Per transaction day: rows, rows landing later than ``max_delay_seconds``, and the largest delay."""
    return profile.late_arrivals(tables.read_transactions(spark, tables_dir), max_delay_seconds)


def orphan_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction customer ids that match no customer row at all, with counts and time range."""
    txns, custs = _inputs(spark, tables_dir)
    return profile.orphan_customer_ids(txns, custs)


def near_match_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that miss every customer exactly but match one after trimming and upper-casing."""
    txns, custs = _inputs(spark, tables_dir)
    return profile.near_match_customer_ids(txns, custs)


def unmatched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions the job's inner join drops: no active customer row with exactly their id."""
    txns, custs = _inputs(spark, tables_dir)
    active = filters.filter_active(custs).select("customer_id")
    # The raw active rows bound the distinct ids from above and let the size
    # check stop early; measuring after distinct() would aggregate the whole dimension.
    plan = batch.resolve_skew(txns, active, "auto")
    return skew.anti_join_split(txns, active, "customer_id", plan)


def check_input_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether both inputs carry the columns and types the job needs (reads no rows)."""
    txns, custs = _inputs(spark, tables_dir)
    return quality.check_input_schema(spark, {"transaction_log": txns, "customers": custs})


# ---------------------------------------------------------------------------
# Quarantine
# ---------------------------------------------------------------------------


def classified_transactions(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Every transaction with ``reason``: the first rule it breaks, or ``loaded``."""
    txns, custs = _inputs(spark, tables_dir)
    active = filters.filter_active(custs).select("customer_id")
    # The raw active rows bound the distinct ids from above and let the size
    # check stop early; measuring after distinct() would aggregate the whole dimension.
    plan = batch.resolve_skew(txns, active, "auto")
    return quality.classify_transactions(txns, active, batch_date, hot_keys=plan)


def quarantine_invalid(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Write every transaction the job would not load, with its first broken rule, to a quarantine table."""
    target = sinks.new_location(spark, "quarantine")
    sinks.save(quality.quarantine_invalid(classified_transactions(spark, tables_dir, batch_date)), target, "errorifexists")
    return sinks.read_loaded(spark, target)


def validity_by_reason(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Transaction rows per quarantine reason, plus the rows that load."""
    return quality.validity_by_reason(classified_transactions(spark, tables_dir, batch_date))


# ---------------------------------------------------------------------------
# Reports on the loaded rows and on the feed
# ---------------------------------------------------------------------------


def loaded_rows(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """The rows the job loads for ``batch_date``, as a lazy plan (no write)."""
    txns, custs = _inputs(spark, tables_dir)
    extract = filters.scan_transactions(txns, batch_date)
    active = filters.scan_active_customers(custs)
    plan = batch.resolve_skew(extract, active, "auto")
    return batch.process_transactions(extract, active, batch_date, run_ts=datetime.now(timezone.utc), hot_keys=plan)


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction day of the loaded rows: rows, amount total, distinct customers."""
    return reports.daily_totals(loaded_rows(spark, tables_dir))


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tier of the loaded rows: rows, amount total and average, distinct customers."""
    return reports.category_totals(loaded_rows(spark, tables_dir))


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer of the loaded rows: rows, amount total, first and last transaction time."""
    return reports.customer_spend(loaded_rows(spark, tables_dir))


def top_customers_by_spend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total amount among the loaded rows."""
    return reports.top_customers_by_spend(loaded_rows(spark, tables_dir), k)


def amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p90 and p99 of amount per tier of the loaded rows."""
    return reports.amount_percentiles(loaded_rows(spark, tables_dir))


def category_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amount of the loaded rows per tier and day, per tier, and overall."""
    return reports.category_daily_rollup(loaded_rows(spark, tables_dir))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of the whole feed: customers with a positive transaction, rows and amount."""
    return reports.monthly_active_customers(tables.read_transactions(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many buy again in each later month."""
    return reports.cohort_retention(current_transactions(spark, tables_dir))


def approx_distinct_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the whole feed: estimated distinct customers (HLL sketch) and exact rows."""
    return reports.approx_distinct_customers_per_day(tables.read_transactions(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of positive transactions: approximate q50, q90 and q99 of amount."""
    return reports.approx_amount_quantiles(tables.read_transactions(spark, tables_dir))


# ---------------------------------------------------------------------------
# Run log
# ---------------------------------------------------------------------------


def validate_batch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run of the run log: the requested batch date, whether it is valid, and its start instant."""
    return runlog.validate_batch_dates(tables.read_job_runs(spark, tables_dir))


def pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid batch starts no run has completed, with attempts and the latest status."""
    return runlog.pending_batches(tables.read_job_runs(spark, tables_dir))


def job_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job name: runs, outcome counts and mean duration of finished runs."""
    return runlog.job_run_stats(tables.read_job_runs(spark, tables_dir))


def runs_during_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that landed while a job run was under way, with that run, which may have read or missed them."""
    arrivals = runlog.arrivals_by_bin(tables.read_transactions(spark, tables_dir))
    finished = runlog.finished_runs_by_bin(tables.read_job_runs(spark, tables_dir))
    return runlog.runs_during_arrival(arrivals, finished, batch.resolve_skew(arrivals, finished, "auto", key="bin"))


# ---------------------------------------------------------------------------
# Customer history over current versions
# ---------------------------------------------------------------------------


def _current_with(spark: SparkSession, tables_dir: str, *required: str) -> DataFrame:
    cur = current_transactions(spark, tables_dir)
    for c in required:
        cur = cur.where(F.col(c).isNotNull())
    return cur


def running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running balance per customer over current transaction versions, in time order."""
    return history.running_spend(_current_with(spark, tables_dir, "customer_id", "transaction_date", "amount"))


def previous_transaction_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current transaction's previous transaction of the same customer and the gap in seconds."""
    return history.previous_transaction_gap(_current_with(spark, tables_dir, "customer_id", "transaction_date"))


def rolling_7day_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and active day: the day's total and the total over that day and the six before."""
    return history.rolling_7day_spend(_current_with(spark, tables_dir, "customer_id", "transaction_date", "amount"))


def rank_within_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current transaction's rank by amount within its customer, largest first."""
    return history.rank_within_customer(_current_with(spark, tables_dir, "customer_id", "amount"))


def first_last_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and most recent current transaction with their ids."""
    return history.first_last_transaction(_current_with(spark, tables_dir, "customer_id", "transaction_date"))


def top3_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day, the three customers with the largest positive spend."""
    cur = _current_with(spark, tables_dir, "customer_id", "transaction_date").where(F.col("amount") > F.lit(0.0))
    return history.top_customers_per_day(cur, 3)


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refund with the one earlier purchase that it reverses; refunds without one have nulls there."""
    finite = F.abs("amount") < float("inf")  # false for NaN, which Spark sorts last
    return timeline.match_refunds(_current_with(spark, tables_dir, "customer_id", "transaction_date").where(finite))


def customer_sessions(spark: SparkSession, tables_dir: str, pause_seconds: float = 1800) -> DataFrame:
    """Bursts of each customer's transactions with short pauses, to spot card misuse and split payments."""
    return timeline.customer_sessions(_current_with(spark, tables_dir, "customer_id", "transaction_date"), pause_seconds)


# ---------------------------------------------------------------------------
# Load strategies
# ---------------------------------------------------------------------------


def enrich_with_latest_customer(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """The job's rows against the current version of each customer only."""
    txns, custs = _inputs(spark, tables_dir)
    latest = versions.latest_customers(custs)
    # Sized on the customer rows, an upper bound of the latest versions.
    plan = batch.resolve_skew(filters.scan_transactions(txns, batch_date), custs.select("customer_id", "customer_name"), "auto")
    return loads.enrich_with_latest_customer(txns, latest, batch_date, hot_keys=plan)


def reconcile_daily_counts(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Load the job's rows, then compare rows per day computed from the inputs with the target's."""
    target = sinks.new_location(spark, PROCESSED_TABLE)
    run_batch_into(spark, tables_dir, target, batch_date)
    return loads.reconcile_daily_counts(loaded_rows(spark, tables_dir, batch_date), sinks.read_loaded(spark, target))


def write_processed_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two day-partitioned loads: 2025-01-01, then 2025-05-01 replacing only its own days."""
    txns, custs = _inputs(spark, tables_dir)
    hot = batch.resolve_skew(txns, filters.scan_active_customers(custs), "auto")
    target = sinks.new_location(spark, PROCESSED_TABLE)
    loads.load_by_day(spark, txns, custs, target, "2025-01-01", hot_keys=hot)
    loads.load_by_day(spark, txns, custs, target, "2025-05-01", hot_keys=hot)
    return sinks.read_loaded(spark, target, schema=loads.BY_DAY_SCHEMA)


def upsert_processed_transactions(
    spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE, cutoff: str = "2025-03-01"
) -> DataFrame:
    """Merge the rows ingested before ``cutoff``, then merge all rows, into one target keyed by txn_id."""
    txns, custs = _inputs(spark, tables_dir)
    # Sized on the active rows, an upper bound of the latest active versions.
    hot = batch.resolve_skew(txns, filters.scan_active_customers(custs), "auto")
    target = sinks.new_location(spark, "processed_by_txn")
    early = txns.where(F.col("ingested_at") < utc_instant(cutoff))
    loads.merge_by_txn_id(spark, early, custs, target, batch_date, hot_keys=hot)
    loads.merge_by_txn_id(spark, txns, custs, target, batch_date, hot_keys=hot)
    return loads.read_merged(spark, target)


def incremental_by_arrival(
    spark: SparkSession, tables_dir: str, since: str = "2025-01-01", until: str = "2025-02-01"
) -> DataFrame:
    """The rows that landed in ``[since, until)``, added to a new target by one run."""
    txns, custs = _inputs(spark, tables_dir)
    hot = batch.resolve_skew(txns, filters.scan_active_customers(custs), "auto")
    target = sinks.new_location(spark, "processed_by_arrival")
    loads.load_by_arrival(spark, txns, custs, target, until, since=since, hot_keys=hot)
    return loads.read_arrived(spark, target)


# ---------------------------------------------------------------------------
# Corrections and recovery
# ---------------------------------------------------------------------------


def enrich_as_of_transaction(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """The job's rows with the customer version in force when each transaction happened."""
    txns, custs = _inputs(spark, tables_dir)
    # Sized on the customer rows, an upper bound of their periods.
    size = custs.select("customer_id", "customer_name", "updated_at")
    plan = batch.resolve_skew(filters.scan_transactions(txns, batch_date), size, "auto")
    return recovery.enrich_as_of_transaction(txns, custs, batch_date, hot_keys=plan)


def export_target_changes(
    spark: SparkSession, tables_dir: str, since: str = "2025-03-01", until: str = "2025-04-01"
) -> DataFrame:
    """Inserted, updated and deleted rows of the target merged by txn_id, exported for a downstream step."""
    txns, custs = _inputs(spark, tables_dir)
    plan = batch.resolve_skew(txns, filters.scan_active_customers(custs), "auto")
    exports = sinks.new_location(spark, "target_changes")
    return sinks.read_loaded(spark, recovery.export_changes(spark, txns, custs, exports, until, since, hot_keys=plan))


def reprocess_quarantine(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """Run the job, set aside what it can't load, then load the rows whose customer id can be repaired."""
    target, quarantine = sinks.new_location(spark, PROCESSED_TABLE), sinks.new_location(spark, "quarantine")
    run_batch_into(spark, tables_dir, target, batch_date)
    recovery.start_quarantine(quality.quarantine_invalid(classified_transactions(spark, tables_dir, batch_date)), quarantine)
    txns, custs = _inputs(spark, tables_dir)
    plan = batch.resolve_skew(txns, filters.scan_active_customers(custs), "auto")
    recovery.repair_quarantine(spark, quarantine, custs, target, batch_date, hot_keys=plan)
    return sinks.read_loaded(spark, target)


def restore_target_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-10") -> DataFrame:
    """The target as the successful runs of the run log left it at ``as_of``, written to a new target."""
    txns, custs = _inputs(spark, tables_dir)
    plan = batch.resolve_skew(txns, filters.scan_active_customers(custs), "auto")
    target = sinks.new_location(spark, PROCESSED_TABLE)
    sinks.save(recovery.restored_rows(tables.read_job_runs(spark, tables_dir), txns, custs, as_of, plan), target)
    return sinks.read_loaded(spark, target)


# ---------------------------------------------------------------------------
# Statements, audits and monthly summaries
# ---------------------------------------------------------------------------


def customer_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A monthly account statement for every customer, quiet months included."""
    txns, custs = _inputs(spark, tables_dir)
    target = sinks.new_location(spark, "monthly_totals")
    sinks.save(statements.monthly_totals(versions.dedup_transactions(txns)), target)
    return statements.customer_statements(sinks.read_loaded(spark, target), versions.latest_customers(custs))


def customer_history(spark: SparkSession, tables_dir: str, cutoff: str = "2025-01-01") -> DataFrame:
    """The customers' names and active flags over time: the export as of ``cutoff`` is merged first, then today's."""
    custs = tables.read_customers(spark, tables_dir)
    target = sinks.new_location(spark, "customer_history")
    early = custs.where(F.col("updated_at").isNull() | (F.col("updated_at") < utc_instant(cutoff)))
    customer_versions.merge_customer_history(spark, early, target)
    customer_versions.merge_customer_history(spark, custs, target)
    return customer_versions.read_customer_history(spark, target)


def audit_sample(spark: SparkSession, tables_dir: str, sample_size: int = 25, seed: str = "audit") -> DataFrame:
    """A repeatable random sample of the loaded transactions, the same number from every tier and month."""
    txns, custs = _inputs(spark, tables_dir)
    plan = batch.resolve_skew(txns, filters.scan_active_customers(custs), "auto")
    target = sinks.new_location(spark, "processed_by_txn")
    loads.merge_by_txn_id(spark, txns, custs, target, hot_keys=plan)
    return statements.audit_sample(loads.read_merged(spark, target), sample_size, seed)


def active_in_both_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many customers were active in both of any two months, from one stored summary a month."""
    target = sinks.new_location(spark, "monthly_customers")
    sinks.save(statements.monthly_customer_sketches(tables.read_transactions(spark, tables_dir)), target)
    return statements.active_in_both_months(sinks.read_loaded(spark, target))


# ---------------------------------------------------------------------------
# Segments
# ---------------------------------------------------------------------------


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Spending segments of the customers, learned from their current transactions."""
    txns, custs = _inputs(spark, tables_dir)
    features = segments.customer_features(versions.dedup_transactions(txns), custs)
    # The scaler, the clustering and the output each read the features: compute them once.
    target = sinks.new_location(spark, "customer_features")
    sinks.save(features, target)
    return segments.customer_segments(sinks.read_loaded(spark, target), k)


# ---------------------------------------------------------------------------
# Join planning report
# ---------------------------------------------------------------------------

JOIN_PLAN_SCHEMA = (
    "customer_id string, est_rows bigint, est_share double, salt_buckets int, "
    "broadcast boolean, customer_side_bytes bigint, broadcast_limit_bytes bigint"
)


def join_plan_report(spark: SparkSession, tables_dir: str, batch_date: str = DEFAULT_BATCH_DATE) -> DataFrame:
    """How the job joins for ``batch_date``: one row per hot key of the extract.

    Shows the measured size of the active-customer side against the
    broadcast limit (null size: over the limit), whether the job broadcasts
    it, and each hot key's estimated rows, share and salt buckets (used when
    the join shuffles).  With no hot key a single row carries the plan.
    """
    txns, custs = _inputs(spark, tables_dir)
    extract = filters.scan_transactions(txns, batch_date)
    active = filters.scan_active_customers(custs)
    limit = skew.broadcast_limit(spark)
    size = skew.measured_size(active, limit)
    n, hot = batch.hot_key_estimates(extract)
    buckets = {k: batch.salt_buckets(c) for k, c in hot}
    common = (size is not None, size, limit)
    rows = [(k, c, c / n if n else None, buckets.get(k), *common) for k, c in hot] or [(None, None, None, None, *common)]
    return spark.createDataFrame(rows, JOIN_PLAN_SCHEMA)
