"""The job run continuously with Structured Streaming.

The transaction feed is a folder that the source system keeps adding files
to; it is read as a stream with a declared schema.  The customer dimension is
a static table joined to every micro-batch.  Sinks are exactly-once: the
Parquet file sink commits each micro-batch through its metadata log;
``foreachBatch`` sinks either rewrite the whole (small, bounded) result or
replace the micro-batch's own partition, so a micro-batch replayed
after a restart leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.config import DEFAULT_BATCH_DATE
from ledgerline.functions.dates import parse_batch_date, utc_date, utc_instant
from ledgerline.operators.enrich import lookup_category, project_output, stamp_status, stamp_time
from ledgerline.operators.filters import filter_positive_amount, filter_since, scan_active_customers
from ledgerline.operators.quality import validity_metrics
from ledgerline.operators.skew import planned_join
from ledgerline.operators.versions import first_arrivals
from ledgerline.sources.sinks import save_micro_batch
from ledgerline.sources.tables import TRANSACTION_SCHEMA


def read_feed(
    spark: SparkSession,
    source: str,
    schema: StructType = TRANSACTION_SCHEMA,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The transaction feed as a stream of the files landing in ``source``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(source)


def _start(writer, trigger: str | None):
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


@contextmanager
def _started_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Settings for the streams started in this block.  A stream keeps the settings it was started with."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# ---------------------------------------------------------------------------
# Continuous enrichment
# ---------------------------------------------------------------------------


def enrich_stream(
    feed: DataFrame,
    customers: DataFrame,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    hot_keys: Mapping[str, int] | None = None,
) -> DataFrame:
    """The job's transform on a stream: cut, join to active customers, tier, status, time.

    ``processing_timestamp`` is the time of the micro-batch that writes the row.
    """
    start = parse_batch_date(batch_date)
    cut = filter_positive_amount(filter_since(feed, start)).select("customer_id", "transaction_date", "amount")
    joined = planned_join(cut, scan_active_customers(customers), "customer_id", hot_keys)
    return project_output(stamp_status(stamp_time(lookup_category(joined))))


def start_enrichment(
    feed: DataFrame,
    customers: DataFrame,
    target: str,
    checkpoint: str,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    hot_keys: Mapping[str, int] | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append enriched rows to ``target`` (Parquet, exactly once) with progress in ``checkpoint``."""
    rows = enrich_stream(feed, customers, batch_date, hot_keys)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start(target)


# ---------------------------------------------------------------------------
# First arrival of each transaction
# ---------------------------------------------------------------------------

_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch stores its new files only.  A log of changes would be replayed from the first one after every restart.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Counting the ids would look each one up once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_first_arrivals(
    feed: DataFrame, target: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Pass on only the first arrival of each txn_id; later versions and repeats are dropped.

    The stream's state keeps every txn_id it has seen, however long ago, in RocksDB, so it may outgrow the memory.  A micro-batch
    picks the best row of each txn_id that is new to the state: earliest ``ingested_at``, ties to the
    largest amount, then the largest transaction_date, nulls lowest.  It lands in ``target`` as a partition of its
    own (:func:`ledgerline.sources.sinks.save_micro_batch`), so a micro-batch that
    was stopped anywhere and runs again doubles nothing.

    The feed must land in arrival order.  Versions of one txn_id that land at
    the same instant are ranked only when they reach the same micro-batch
    (they do when they arrive in the same file); across micro-batches the
    earlier batch's row stands, since an appended row is never withdrawn.
    """
    new_ids = feed.select("txn_id").dropDuplicates().withColumn("is_new", F.lit(True))
    tagged = feed.withColumn("is_new", F.lit(False)).unionByName(new_ids, allowMissingColumns=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        save_micro_batch(first_arrivals(batch, new="is_new"), batch_id, target)

    with _started_with(feed.sparkSession, _STATE_ON_DISK):
        return _start(tagged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


# ---------------------------------------------------------------------------
# Corrections
# ---------------------------------------------------------------------------

CORRECTION_SCHEMA = (
    "txn_id long, corrected_at timestamp, customer_id string, transaction_date timestamp, "
    "new_amount double, replaced_at timestamp, old_amount double"
)


def correction_candidates(feed: DataFrame, max_age_seconds: int = 7 * 86_400, disorder: str = "1 hour") -> DataFrame:
    """Every version of a transaction beside each earlier one that landed at most ``max_age_seconds`` before it.

    The stream is joined with itself.  Its state drops a version once no later one can be that close any more.
    """
    timed = feed.withWatermark("ingested_at", disorder)
    values = ("amount", "transaction_date", "customer_id")
    new = timed.select("txn_id", F.col("ingested_at").alias("corrected_at"), *[F.col(c).alias(f"new_{c}") for c in values])
    old = timed.select(F.col("txn_id").alias("old_txn_id"), F.col("ingested_at").alias("replaced_at"), *[F.col(c).alias(f"old_{c}") for c in values])
    age = F.expr(f"INTERVAL {int(max_age_seconds)} SECONDS")
    close = (F.col("replaced_at") < F.col("corrected_at")) & (F.col("corrected_at") <= F.col("replaced_at") + age)
    return new.join(old, (F.col("txn_id") == F.col("old_txn_id")) & close)


def corrections(candidates: DataFrame) -> DataFrame:
    """Versions that differ from the one just before them, from all candidates of some versions."""
    versions = candidates.groupBy("txn_id", "corrected_at").agg(
        F.max(F.struct("new_amount", "new_transaction_date", "new_customer_id")).alias("new"),
        F.max(F.struct("replaced_at", "old_amount", "old_transaction_date", "old_customer_id")).alias("old"),
    )
    same = F.lit(True)
    for c in ("amount", "transaction_date", "customer_id"):
        same = same & F.col(f"new.new_{c}").eqNullSafe(F.col(f"old.old_{c}"))
    return versions.where(~same).select(
        "txn_id", "corrected_at", F.col("new.new_customer_id").alias("customer_id"), F.col("new.new_transaction_date").alias("transaction_date"),
        "new.new_amount", "old.replaced_at", "old.old_amount",
    )


def start_corrections(
    feed: DataFrame, target: str, checkpoint: str, max_age_seconds: int = 7 * 86_400, trigger: str | None = None
) -> StreamingQuery:
    """Write each correction with its old and new values to ``target`` as soon as it lands.

    A correction differs in customer, date or amount from the version just before it, which landed at most
    ``max_age_seconds`` earlier.  Versions that land at the same instant count as one, chosen as in
    :func:`ledgerline.operators.versions.dedup_transactions`; they must reach the same micro-batch.  The feed must land
    in arrival order, so all earlier versions are known when one arrives.  The work for one txn_id grows with the square
    of the versions that it gets within ``max_age_seconds``, usually two or three.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        save_micro_batch(corrections(batch), batch_id, target)

    writer = correction_candidates(feed, max_age_seconds).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, trigger).start()


# ---------------------------------------------------------------------------
# Silent customers
# ---------------------------------------------------------------------------

SILENCE_SCHEMA = "customer_id string, last_arrival timestamp, alert_at timestamp"
_MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def silences(feed: DataFrame, max_silence_seconds: int = 30 * 86_400) -> DataFrame:
    """One row per customer and silence: nothing landed from them for ``max_silence_seconds`` after ``last_arrival``.

    Arrivals that follow each other sooner form one session, which ends once the whole feed is later than ``alert_at``
    without another one.  The state is one row per customer.
    """
    arrivals = feed.where(F.col("customer_id").isNotNull()).select("customer_id", "ingested_at").withWatermark("ingested_at", "1 millisecond")
    session = F.session_window("ingested_at", f"{int(max_silence_seconds)} seconds")
    return arrivals.groupBy("customer_id", session.alias("session")).agg(F.max("ingested_at").alias("last_arrival")).select(
        "customer_id", "last_arrival", F.col("session.end").alias("alert_at")
    )


def start_silence_alerts(
    feed: DataFrame, target: str, checkpoint: str, max_silence_seconds: int = 30 * 86_400, trigger: str | None = None
) -> StreamingQuery:
    """Append an alert to ``target`` (Parquet, exactly once) as soon as a customer has been silent for too long.

    The feed must land in arrival order.  The feed's clock counts whole milliseconds.
    """
    # Merges a busy customer's arrivals before they are shuffled.
    with _started_with(feed.sparkSession, {_MERGE_EARLY: "true"}):
        writer = silences(feed, max_silence_seconds).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        return _start(writer, trigger).start(target)


# ---------------------------------------------------------------------------
# Running aggregates
# ---------------------------------------------------------------------------


def _rewrite_each_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def daily_totals_stream(feed: DataFrame) -> DataFrame:
    """Rows and amount of positive transactions per UTC event day, late rows included."""
    rows = filter_positive_amount(feed.where(F.col("transaction_date").isNotNull()))
    return rows.groupBy(utc_date("transaction_date").alias("txn_day")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("total_amount")
    )


def start_daily_totals(feed: DataFrame, target: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep ``target`` equal to the totals so far; each micro-batch rewrites the (one row per day) result."""
    writer = (
        daily_totals_stream(feed)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_each_batch(target))
    )
    return _start(writer, trigger).start()


def validity_counts_stream(
    feed: DataFrame,
    customers: DataFrame,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    hot_keys: Mapping[str, int] | None = None,
) -> DataFrame:
    """Running invalid and processed counters of the continuous job (no amount filter)."""
    start = parse_batch_date(batch_date)
    cut = feed.where(F.col("transaction_date") >= utc_instant(start)).select("customer_id", "amount")
    joined = planned_join(cut, scan_active_customers(customers).select("customer_id"), "customer_id", hot_keys)
    return joined.agg(*validity_metrics())


def start_validity_counts(
    feed: DataFrame,
    customers: DataFrame,
    target: str,
    checkpoint: str,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    hot_keys: Mapping[str, int] | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    writer = (
        validity_counts_stream(feed, customers, batch_date, hot_keys)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_rewrite_each_batch(target))
    )
    return _start(writer, trigger).start()


# ---------------------------------------------------------------------------
# Event-time windows with a lateness bound, and capture of late rows
# ---------------------------------------------------------------------------


def arrival_delay_exceeds(lateness_seconds: int):
    """Rows that landed more than ``lateness_seconds`` after they happened."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("transaction_date")
    return delay > F.lit(lateness_seconds * 1_000_000)


def split_late(feed: DataFrame, lateness_seconds: int = 86_400) -> tuple[DataFrame, DataFrame]:
    """(rows within the lateness bound, rows beyond it); rows without a date count as late.

    The test is per row (arrival minus event time), so it does not depend on
    how rows are grouped into micro-batches and replays identically.
    """
    dated = F.col("transaction_date").isNotNull()
    late = ~dated | arrival_delay_exceeds(lateness_seconds)
    return feed.where(~late), feed.where(late)


HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, row_count long, total_amount double"


def windowed_totals_stream(feed: DataFrame, lateness_seconds: int = 86_400, window: str = "1 hour") -> DataFrame:
    """Event-time totals of positive transactions per ``window`` with a watermark of ``lateness``.

    A window is emitted once the watermark passes its end; rows beyond the
    lateness bound are left out (see :func:`split_late` to keep them).
    """
    on_time, _ = split_late(feed, lateness_seconds)
    rows = filter_positive_amount(on_time).withWatermark("transaction_date", f"{lateness_seconds} seconds")
    return rows.groupBy(F.window("transaction_date", window)).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("total_amount")
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "row_count",
        "total_amount",
    )


def start_windowed_totals(
    feed: DataFrame, target: str, checkpoint: str, lateness_seconds: int = 86_400, trigger: str | None = None
) -> StreamingQuery:
    writer = (
        windowed_totals_stream(feed, lateness_seconds)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger).start(target)


def start_late_capture(
    feed: DataFrame, target: str, checkpoint: str, lateness_seconds: int = 86_400, trigger: str | None = None
) -> StreamingQuery:
    """Append rows beyond the lateness bound to a side table instead of losing them."""
    _, late = split_late(feed, lateness_seconds)
    writer = late.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start(target)
