"""The enrichment job: extract, join, tier, stamp, load, count and check.

``process_transactions`` is the lazy transform on any two DataFrames;
``run_batch`` is the whole job over the raw inputs, writing one target and
returning its counters.  The counters are computed by ``observe`` during the
write, so the rows are read once and the counts describe exactly the rows
written.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ledgerline.config import DEFAULT_BATCH_DATE
from ledgerline.functions.dates import as_instants, parse_batch_date
from ledgerline.operators.enrich import lookup_category, project_output, run_instant, stamp_status, stamp_time
from ledgerline.operators.filters import filter_since, scan_active_customers, scan_transactions
from ledgerline.operators.layout import coalesce_output, repartition_salted
from ledgerline.operators.quality import observe_validity, require_input_schema
from ledgerline.operators.skew import JoinPlan, plan_join, planned_join
from ledgerline.sources.jdbc import JdbcTable
from ledgerline.sources.sinks import count_rows, save

LOG = logging.getLogger("ledgerline.batch")

# How the customer join is planned: "auto" broadcasts the customer side when
# its measured size is under the session's broadcast threshold and otherwise
# salts hot keys found with a one-pass sketch; "detect" always salts;
# "aqe" leaves the choice and skew to Spark; a mapping {key: buckets} salts
# the given keys; a JoinPlan is used as given.
SkewPolicy = str | Mapping[str, int] | JoinPlan | None


def hot_key_estimates(
    transactions: DataFrame,
    key: str = "customer_id",
    min_share: float = 0.01,
    tracked_items: int = 10_000,
) -> tuple[int, list[tuple[str, int]]]:
    """(row count, [(key, estimated rows)]) for keys estimated at ``min_share`` of the rows or more.

    One aggregation counts the rows and keeps a frequent-items sketch of the
    key (``approx_top_k`` tracking at most ``tracked_items`` items per task).
    At most ``1 / min_share`` keys can hold ``min_share`` of the rows, so the
    result is small.  Null keys are left out: they never match in a join.
    """
    top = math.ceil(1 / min_share)
    row = transactions.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{key}`, {top}, {max(tracked_items, top)})").alias("top"),
    ).first()
    n = row["n"] or 0
    hot = [
        (item["item"], int(item["count"]))
        for item in row["top"] or []
        if item["item"] is not None and item["count"] >= min_share * n
    ]
    return n, hot


def salt_buckets(rows: int, min_buckets: int = 10, rows_per_bucket: int = 2_000_000) -> int:
    """Salt buckets for a hot key of ``rows`` rows: about ``rows_per_bucket`` per bucket, at least ``min_buckets``."""
    return max(min_buckets, -(-rows // rows_per_bucket))


def detect_hot_keys(
    transactions: DataFrame,
    key: str = "customer_id",
    min_share: float = 0.01,
    min_buckets: int = 10,
    rows_per_bucket: int = 2_000_000,
) -> dict[str, int]:
    """Hot join keys of ``transactions`` and salt buckets for each, from one bounded-memory pass.

    Each hot key gets enough buckets for about ``rows_per_bucket`` rows per
    bucket, at least ``min_buckets``.  Detection only decides which keys are
    spread; the join result does not depend on it.
    """
    _, hot = hot_key_estimates(transactions, key, min_share)
    return {k: salt_buckets(count, min_buckets, rows_per_bucket) for k, count in hot}


def resolve_skew(
    transactions: DataFrame, customers: DataFrame, skew: SkewPolicy, key: str = "customer_id"
) -> JoinPlan:
    if isinstance(skew, JoinPlan):
        return skew
    if skew is None or skew == "aqe":
        return JoinPlan(broadcast=False)
    if skew == "auto":
        return plan_join(transactions, customers, key, detect=lambda df: detect_hot_keys(df, key))
    if skew == "detect":
        return JoinPlan(broadcast=False, hot_keys=detect_hot_keys(transactions, key))
    if isinstance(skew, Mapping):
        return JoinPlan(broadcast=False, hot_keys=skew)
    raise ValueError(f"unknown skew policy {skew!r}")


def enrich(
    joined: DataFrame,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Tier, run time and status on joined rows (all columns kept)."""
    return stamp_status(stamp_time(lookup_category(joined), run_ts))


def process_transactions(
    transactions: DataFrame,
    customers: DataFrame,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    run_ts: datetime | None = None,
    hot_keys: Mapping[str, int] | JoinPlan | None = None,
    spread_partitions: int | None = None,
    output_partitions: int | None = None,
) -> DataFrame:
    """The job's transform: join, date cut, tier, status, run time, projection.

    ``transactions`` needs ``customer_id, transaction_date, amount``;
    ``customers`` needs ``customer_id, customer_name`` and should already be
    restricted to active rows.  No amount filter: null amounts are kept (and
    counted invalid by :func:`ledgerline.operators.quality.count_validity`).
    The date cut is written after the join as in the job's definition;
    Catalyst pushes it below the join into the transaction scan.

    ``hot_keys`` spreads those keys over salt buckets in the join (a
    :class:`JoinPlan` may instead ask for a broadcast of the customer side);
    ``spread_partitions`` adds the salted redistribution and
    ``output_partitions`` caps the number of writers, both off by default
    because at scale they cost a shuffle or limit write parallelism.
    """
    start = parse_batch_date(batch_date)
    dim = customers.select("customer_id", "customer_name")
    plan = hot_keys if isinstance(hot_keys, JoinPlan) else JoinPlan(broadcast=False, hot_keys=hot_keys)
    joined = planned_join(transactions, dim, "customer_id", plan)
    cut = as_instants(filter_since(joined, start), "transaction_date")
    out = enrich(cut, run_ts)
    if spread_partitions:
        out = repartition_salted(out, partitions=spread_partitions)
    out = project_output(out)
    if output_partitions:
        out = coalesce_output(out, output_partitions)
    return out


@dataclass(frozen=True)
class BatchReport:
    """Counters of one run."""

    batch_date: date
    invalid_records: int
    processed_records: int
    total_records: int
    target: object
    processing_timestamp: datetime

    def to_row(self) -> tuple:
        return (self.batch_date, self.invalid_records, self.processed_records, self.total_records)


REPORT_SCHEMA = StructType(
    [
        StructField("batch_date", DateType()),
        StructField("invalid_records", LongType()),
        StructField("processed_records", LongType()),
        StructField("total_records", LongType()),
    ]
)


class LoadCheckError(RuntimeError):
    pass


def run_batch(
    spark: SparkSession,
    transactions: DataFrame,
    customers: DataFrame,
    target: str | JdbcTable,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    mode: str = "overwrite",
    run_ts: datetime | None = None,
    skew: SkewPolicy = "auto",
    spread_partitions: int | None = None,
    output_partitions: int | None = None,
    fmt: str = "parquet",
) -> BatchReport:
    """The whole job: extract, transform, load into ``target``, report and check.

    1. ``batch_date`` is validated on the driver (malformed: ``ValueError``
       before any read) and the inputs' schemas are checked (no rows read).
    2. Extracts: transactions with ``transaction_date >= batch_date`` and
       ``amount > 0``; customers with ``active`` true.  Both filters reach the
       scan.
    3. Transform as :func:`process_transactions`.  With ``skew="auto"`` the
       customer side is broadcast when its measured size is under the
       session's broadcast threshold; otherwise hot keys are salted in a
       shuffle join.
    4. Load with ``mode`` (``overwrite`` replaces the whole target), counting
       invalid and processed rows in the same pass.  ``target`` is a file
       location (``fmt``, Parquet by default) or a
       :class:`~ledgerline.sources.jdbc.JdbcTable`.
    5. Count the target as read back; after an overwrite it must equal
       invalid + processed, else :class:`LoadCheckError`.
    """
    start = parse_batch_date(batch_date)
    require_input_schema({"transaction_log": transactions, "customers": customers})
    instant = run_instant(run_ts)
    txns = scan_transactions(transactions, start)
    custs = scan_active_customers(customers)
    hot = resolve_skew(txns, custs, skew)
    out = process_transactions(
        txns,
        custs,
        start,
        run_ts=instant,
        hot_keys=hot,
        spread_partitions=spread_partitions,
        output_partitions=output_partitions,
    )
    observed, obs = observe_validity(out)
    if isinstance(target, JdbcTable):
        target.save(observed, mode)
    else:
        save(observed, target, mode=mode, fmt=fmt)
    metrics = obs.get
    invalid = int(metrics.get("invalid_records", 0) or 0)
    processed = int(metrics.get("processed_records", 0) or 0)
    total = target.count(spark) if isinstance(target, JdbcTable) else count_rows(spark, target, fmt)
    LOG.info(
        "run_batch batch_date=%s mode=%s invalid_records=%d processed_records=%d total_records=%d target=%s",
        start.date().isoformat(), mode, invalid, processed, total, target,
    )
    if mode.lower() == "overwrite" and total != invalid + processed:
        raise LoadCheckError(f"target {target} holds {total} rows, expected {invalid + processed}")
    return BatchReport(start.date(), invalid, processed, total, target, instant)


def report_frame(spark: SparkSession, reports: list[BatchReport]) -> DataFrame:
    return spark.createDataFrame([r.to_row() for r in reports], REPORT_SCHEMA)
