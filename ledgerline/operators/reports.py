"""Reports over loaded rows and over the whole feed.

Totals are hash aggregations with partial (map-side) combining.  Exact
percentiles count rows per distinct amount first and then run ordered
counts in value blocks, so no tier is handled by a single task.  Approximate reports use
Spark's sketches (HyperLogLog, quantile summaries), whose per-group state has
a fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date, utc_month
from ledgerline.operators.ordered import cumulative_counts


def daily_totals(loaded: DataFrame) -> DataFrame:
    """Per UTC transaction day: rows, amount total, distinct customers."""
    return loaded.groupBy(utc_date("transaction_date").alias("txn_day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def category_totals(loaded: DataFrame) -> DataFrame:
    """Per customer tier: rows, amount total and average, distinct customers."""
    return loaded.groupBy("customer_category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").alias("total_amount"),
        (F.sum("amount") / F.count(F.lit(1))).alias("avg_amount"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def customer_spend(loaded: DataFrame) -> DataFrame:
    """Per customer: rows, amount total, first and last transaction time."""
    return loaded.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").alias("total_amount"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    )


def top_customers_by_spend(loaded: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total amount (ties by id), ranked 1..k.

    ``orderBy().limit(k)`` keeps the top ``k`` of each partition before the
    single merge, so only ``k`` rows per task move.
    """
    top = customer_spend(loaded).orderBy(F.col("total_amount").desc(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn(
        "spend_rank",
        F.row_number().over(Window.orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())).cast("int"),
    )
    return ranked.select("spend_rank", "customer_id", "total_amount", "row_count")


def monthly_active_customers(transactions: DataFrame) -> DataFrame:
    """Per UTC month: distinct customers with a positive transaction, rows and amount."""
    return (
        transactions.where(
            F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & (F.col("amount") > F.lit(0.0))
        )
        .groupBy(utc_month("transaction_date").alias("txn_month"))
        .agg(
            F.count_distinct("customer_id").alias("active_customers"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months after it: the cohort's customers, and how many bought.

    A customer shrinks to the set of its months before the shuffle, so a customer with many rows is no larger
    there than any other.
    """
    bought = transactions.where(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & (F.col("amount") > F.lit(0.0))
    ).select("customer_id", utc_month("transaction_date").alias("month"))
    customers = bought.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    month = customers.select("cohort_month", F.explode("months").alias("month"))
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = month.groupBy("cohort_month", after.cast("int").alias("months_after")).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active in its first month.
    everyone = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_after", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def exact_percentiles(
    df: DataFrame,
    group: str,
    value: str = "amount",
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Nearest-rank percentiles per group: the smallest v with at least p% of values <= v.

    Rows are first counted per (group, value); running counts over each
    group's distinct values (see :mod:`ledgerline.operators.ordered`, which
    keeps a large group off a single task) then find each percentile.
    ``percents`` are whole percentages, so the rank test is exact integer
    arithmetic.  Null values are ignored.  Columns: ``group, row_count, p<N>...``.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    running = cumulative_counts(counted, [group], value, "__n", output="__cum", total="__total")
    aggs = [
        F.min(F.when(F.col("__cum") * F.lit(100) >= F.col("__total") * F.lit(p), F.col(value))).alias(f"p{p}")
        for p in percents
    ]
    return running.groupBy(group).agg(F.max("__total").alias("row_count"), *aggs)


def amount_percentiles(loaded: DataFrame) -> DataFrame:
    """Exact p50, p90, p99 of amount per customer tier."""
    return exact_percentiles(loaded, "customer_category").select("customer_category", "row_count", "p50", "p90", "p99")


def category_daily_rollup(loaded: DataFrame) -> DataFrame:
    """Rows and amount per tier and day, per tier (day null) and overall (both null)."""
    with_day = loaded.withColumn("txn_day", utc_date("transaction_date"))
    return with_day.rollup("customer_category", "txn_day").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").alias("total_amount")
    )


def approx_distinct_customers_per_day(transactions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: estimated distinct customers (HLL sketch of 2^lg_config_k registers) and exact rows.

    The sketch keeps exact coupon lists while a day has few distinct ids, so
    small counts come out exact; its relative standard error at 2^14
    registers is about 0.8%.  Ids enter it as hashes, since it skips empty strings.
    """
    return (
        transactions.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy(utc_date("transaction_date").alias("txn_day"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("customer_id"), lg_config_k)).alias("approx_customers"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC month of positive transactions: q50, q90, q99 from a quantile summary.

    Each returned value is an amount of the month whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        transactions.where(F.col("transaction_date").isNotNull() & (F.col("amount") > F.lit(0.0)))
        .groupBy(utc_month("transaction_date").alias("txn_month"))
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("__q"))
        .select(
            "txn_month",
            "row_count",
            F.col("__q")[0].alias("q50"),
            F.col("__q")[1].alias("q90"),
            F.col("__q")[2].alias("q99"),
        )
    )
