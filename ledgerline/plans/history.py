"""The customer dimension's history, kept in a stored table that every export is merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.versions import active_rank
from ledgerline.sources.sinks import is_loaded, mark_load, new_location, read_loaded, save, unfinished_source

HISTORY_SCHEMA = (
    "customer_id string, version int, customer_name string, active boolean, "
    "valid_from timestamp, valid_to timestamp, is_current boolean, id_bucket int"
)


def unchanged_periods(versions: DataFrame) -> DataFrame:
    """One row per period in which a customer's name and active flag stayed the same.

    ``versions`` holds customer_id, customer_name, active and updated_at; a null time is earlier than any other.  Of
    different rows at one time a single one counts: active true over false over null, then the smallest name, null first.
    """
    in_time = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("updated_at"))
    state = F.struct("customer_name", "active")
    single = (
        versions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "updated_at")
        .agg(F.min(F.struct(active_rank().alias("k"), "customer_name", "active")).alias("v"))
        .select("customer_id", "updated_at", "v.customer_name", "v.active")
    )
    # The first version has nothing before it, so its lag is null and never equal to a state.
    starts = single.withColumn("same", state.eqNullSafe(F.lag(state).over(in_time))).where(~F.col("same"))
    next_start = F.lead(F.struct("updated_at")).over(in_time)
    return starts.select(
        "customer_id",
        F.row_number().over(in_time).cast("int").alias("version"),
        "customer_name",
        "active",
        F.col("updated_at").alias("valid_from"),
        next_start["updated_at"].alias("valid_to"),
        next_start.isNull().alias("is_current"),
    )


def merge_customer_history(spark: SparkSession, export: DataFrame, target: str, buckets: int = 64) -> int:
    """Merge a whole export of the customer table into the history at ``target``; return the buckets rewritten.

    Customers are stored in ``buckets`` parts by a hash of their id, and only parts with a change are rewritten, so
    merging an export again writes nothing.  Keep the number of buckets of a table.  The new periods are written to
    the shared scratch folder first; a merge that was stopped while publishing them is finished by the next one.
    """
    if pending := unfinished_source(spark, target):
        _publish(spark, spark.read.schema(HISTORY_SCHEMA).parquet(pending), target, pending)
    versions = export.select("customer_id", "customer_name", "active", "updated_at")
    stored = read_customer_history(spark, target) if is_loaded(spark, target) else None
    if stored is not None:
        versions = versions.unionByName(stored.select("customer_id", "customer_name", "active", F.col("valid_from").alias("updated_at")))
    bucket = F.pmod(F.hash("customer_id"), F.lit(buckets)).alias("id_bucket")
    source = new_location(spark, "customer-history")
    save(unchanged_periods(versions).select("*", bucket), source)
    rebuilt = spark.read.schema(HISTORY_SCHEMA).parquet(source)
    if stored is None:
        _publish(spark, rebuilt, target, source)
        return rebuilt.select("id_bucket").distinct().count()
    # Versions are only ever added, so any change leaves a row that wasn't there before.
    changed = [r[0] for r in rebuilt.drop("id_bucket").exceptAll(stored).select(bucket).distinct().collect()]
    if changed:
        _publish(spark, rebuilt.where(F.col("id_bucket").isin(changed)), target, source)
    return len(changed)


def _publish(spark: SparkSession, rows: DataFrame, target: str, source: str) -> None:
    """Replace the buckets present in ``rows``; publishing all of ``source`` instead gives the same table."""
    mark_load(spark, target, "loading", source)
    save(rows.hint("rebalance", "id_bucket"), target, mode="overwrite", partition_by=["id_bucket"], partition_overwrite="dynamic")
    mark_load(spark, target, "committed")


def read_customer_history(spark: SparkSession, target: str) -> DataFrame:
    """The stored periods of all customers."""
    return read_loaded(spark, target, schema=HISTORY_SCHEMA).drop("id_bucket")
