"""Versions of transactions and customers: redeliveries, corrections, current rows.

Choosing one row per key is an aggregation of a sortable struct (``max`` or
``min`` of ``struct(sort keys..., payload...)``).  Few rows are repeats, so
combining them before the shuffle would only add a sort: rows are dealt by key
first and aggregated once.  Struct ordering puts null fields lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.config import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
from ledgerline.sources.sinks import partitions_for

_LONG_MAX = 9223372036854775807


def dedup_transactions(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """Current version of each transaction: latest ``ingested_at``.

    Ties go to the largest amount, then the largest transaction_date, then the
    largest customer_id, nulls lowest.  Exact repeats collapse.
    """
    best = F.max(F.struct("ingested_at", "amount", "transaction_date", "customer_id")).alias("v")
    return df.repartition(partitions_for(df), key).groupBy(key).agg(best).select(
        key,
        F.col("v.customer_id").alias("customer_id"),
        F.col("v.transaction_date").alias("transaction_date"),
        F.col("v.amount").alias("amount"),
        F.col("v.ingested_at").alias("ingested_at"),
    )


def first_arrivals(df: DataFrame, key: str = "txn_id", new: str | None = None) -> DataFrame:
    """First arrival of each transaction: earliest ``ingested_at``.

    Ties go to the largest amount, then the largest transaction_date (nulls
    lowest), then the largest customer_id.  With ``new``, only transactions that have a row
    with that flag are returned; such a row names the transaction and is no arrival itself.
    """
    neg_ingested = -F.unix_micros("ingested_at")
    version = F.struct(neg_ingested.alias("k"), "amount", "transaction_date", "customer_id", "ingested_at")
    dealt = df.repartition(key)
    if new is None:
        found = dealt.groupBy(key).agg(F.max(version).alias("v"))
    else:
        found = dealt.groupBy(key).agg(F.max(F.when(~F.col(new), version)).alias("v"), F.max(new).alias("n")).where("n")
    return found.select(
        key, *[F.col(f"v.{c}").alias(c) for c in TRANSACTION_COLUMNS if c != key]
    ).select(*TRANSACTION_COLUMNS)


def exact_duplicates(df: DataFrame, columns: tuple[str, ...] = TRANSACTION_COLUMNS) -> DataFrame:
    """Rows delivered more than once, identical in every column (nulls equal), with ``copies``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def conflicting_versions(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """Transactions that arrived in two or more distinct versions.

    ``first_amount``: amount of the earliest arrival (ties to the smallest
    amount, null lowest); ``current_amount``: amount of the version
    :func:`dedup_transactions` picks.
    """
    versions = df.select(*TRANSACTION_COLUMNS).repartition(key).distinct()
    return (
        versions.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(F.struct("ingested_at", "amount")).alias("first"),
            F.max(F.struct("ingested_at", "amount", "transaction_date", "customer_id")).alias("current"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("versions") >= 2)
        .select(
            key,
            "versions",
            F.col("first.amount").alias("first_amount"),
            F.col("current.amount").alias("current_amount"),
            "first_ingested_at",
            "last_ingested_at",
        )
    )


def active_rank() -> Column:
    """Which of two customer rows of the same time counts: active before inactive before unknown."""
    return F.when(F.col("active") == F.lit(True), 0).when(F.col("active") == F.lit(False), 1).otherwise(2)


def latest_customers(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """One current row per non-null customer id: the latest ``updated_at`` (nulls lowest).

    Ties prefer active true over false over null, then the smallest
    customer_name with null lowest.  Expressed as ``min`` of a struct of
    sort keys, so it aggregates map-side.
    """
    newest_first = F.coalesce(-F.unix_micros("updated_at"), F.lit(_LONG_MAX))
    name_rank = F.when(F.col("customer_name").isNull(), 0).otherwise(1)
    best = F.min(
        F.struct(
            newest_first.alias("k1"),
            active_rank().alias("k2"),
            name_rank.alias("k3"),
            F.col("customer_name").alias("k4"),
            "customer_name",
            "active",
            "updated_at",
        )
    ).alias("v")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col(f"v.{c}").alias(c) for c in CUSTOMER_COLUMNS if c != key])
    )


def customer_periods(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """When each version of a customer was in force: ``valid_from`` (inclusive) to ``valid_to``, null where open.

    A version holds from its ``updated_at`` until the next one's; the earliest also covers all time before it.
    Rows tied on ``updated_at`` count as one version: active true over false over null, then the smallest
    customer_name, null first.
    """
    best = F.min(F.struct(active_rank().alias("k"), "customer_name", "active")).alias("v")
    in_time = Window.partitionBy(key).orderBy(F.asc_nulls_first("updated_at"))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key, "updated_at")
        .agg(best)
        .withColumns({"nth": F.row_number().over(in_time), "valid_to": F.lead("updated_at").over(in_time)})
        .select(
            key,
            F.col("v.customer_name").alias("customer_name"),
            F.col("v.active").alias("active"),
            F.when(F.col("nth") > 1, F.col("updated_at")).alias("valid_from"),
            "valid_to",
        )
    )


def duplicate_customers(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Customer ids with two or more rows: ``row_count, active_rows, distinct_names``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("active") == F.lit(True)).alias("active_rows"),
            F.count_distinct("customer_name").alias("distinct_names"),
        )
        .where(F.col("row_count") >= 2)
    )
