"""Profiles of the inputs: completeness, activity, arrival delays and key coverage.

Key-coverage reports aggregate the transaction side to one row per id before
they meet the customer side, so a hot id costs one row in the join instead
of all its transactions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date
from ledgerline.functions.keys import id_normal_form

_MICROS_PER_SECOND = 1_000_000


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounding toward negative infinity."""
    d = F.lit(denominator).cast("long")
    return ((numerator - F.pmod(numerator, d)) / d).cast("long")


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and nulls per column of each table, one pass per table.

    ``null_share`` is ``null_rows / total_rows`` and 0 for an empty table;
    empty strings and NaN are not null.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("__total"),
            *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)],
        )
        pairs = ", ".join(f"'{c}', `__null_{i}`" for i, c in enumerate(cols))
        long = counts.selectExpr("__total AS total_rows", f"stack({len(cols)}, {pairs}) AS (column_name, null_rows)")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "total_rows", "null_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    share = F.when(F.col("total_rows") == 0, F.lit(0.0)).otherwise(F.col("null_rows") / F.col("total_rows"))
    return out.withColumn("null_share", share)


def customer_activity_counts(customers: DataFrame) -> DataFrame:
    """Rows and distinct non-null ids per value of ``active`` (null is its own group)."""
    return customers.groupBy("active").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("customer_id").alias("distinct_ids")
    )


def late_arrivals(transactions: DataFrame, max_delay_seconds: int = 86_400) -> DataFrame:
    """Per UTC transaction day: rows, rows arriving later than ``max_delay``, and the largest delay."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("transaction_date")
    return (
        transactions.where(F.col("transaction_date").isNotNull())
        .groupBy(utc_date("transaction_date").alias("txn_day"))
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(delay > F.lit(max_delay_seconds * _MICROS_PER_SECOND)).alias("late_rows"),
            F.max(floor_div(delay, _MICROS_PER_SECOND)).alias("max_delay_seconds"),
        )
    )


def transaction_id_summary(transactions: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per non-null transaction customer id: rows, first and last transaction time."""
    return (
        transactions.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("transaction_date").alias("first_seen"),
            F.max("transaction_date").alias("last_seen"),
        )
    )


def orphan_customer_ids(transactions: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Transaction ids that match no customer row at all, with their counts and time range."""
    known = customers.select(key).where(F.col(key).isNotNull()).distinct()
    return transaction_id_summary(transactions, key).join(known, key, "left_anti")


def near_match_customer_ids(transactions: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Ids that miss every customer exactly but match one after trimming and upper-casing.

    ``matched_id`` is the smallest customer id with the same normal form.
    """
    known = customers.select(key).where(F.col(key).isNotNull()).distinct()
    used = (
        transactions.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .join(known, key, "left_anti")
        .withColumn("__norm", id_normal_form(key))
    )
    by_norm = known.groupBy(id_normal_form(key).alias("__norm")).agg(F.min(key).alias("matched_id"))
    return used.join(by_norm, "__norm").select(key, "matched_id", "row_count")
