"""What customers, auditors and planners ask of the transaction history, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_month

#: Each monthly summary keeps up to 2**14 hashed ids (128 KB); beyond, its standard error is about 0.8%.
SKETCH_LOG_SIZE = 14


def monthly_totals(current: DataFrame) -> DataFrame:
    """Per customer and UTC month: rows, purchases (positive amounts) and refunds (negative ones).

    Rows without a customer, a date or a finite amount are left out.
    """
    usable = current.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL AND abs(amount) < double('infinity')")
    return usable.groupBy("customer_id", utc_month("transaction_date").alias("statement_month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(F.greatest("amount", F.lit(0.0))).alias("purchases"),
        F.sum(F.least("amount", F.lit(0.0))).alias("refunds"),
    )


def customer_statements(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """One statement per customer and month, from the customer's first month to the last month of ``totals``.

    ``totals`` comes from :func:`monthly_totals` and is read twice; ``customers`` holds one row per id.  A month
    without rows repeats the balance.  The sums are rounded to cents at the end.  A customer has at most one
    row a month here, so no window grows with the number of transactions.
    """
    last = totals.agg(F.max("statement_month")).first()[0]
    in_time = Window.partitionBy("customer_id").orderBy("statement_month")
    until = F.coalesce(F.add_months(F.lead("statement_month").over(in_time), -1), F.lit(last).cast("date"))
    balance = F.sum(F.col("purchases") + F.col("refunds")).over(in_time)
    told = totals.withColumns({"until": until, "balance": balance})
    # Taken from the month before, not computed again, so that both agree to the last bit.
    told = told.withColumn("before", F.coalesce(F.lag("balance").over(in_time), F.lit(0.0)))
    months = F.sequence("statement_month", "until", F.expr("INTERVAL 1 MONTH"))
    every = told.select("*", F.posexplode(months).alias("nth", "month"))
    busy = F.col("nth") == 0
    cents = lambda c: F.round(c, 2) + F.lit(0.0)
    return every.join(customers.select("customer_id", "customer_name"), "customer_id", "left").select(
        "customer_id",
        F.col("month").alias("statement_month"),
        "customer_name",
        F.when(busy, F.col("txn_count")).otherwise(0).alias("txn_count"),
        cents(F.when(busy, F.col("before")).otherwise(F.col("balance"))).alias("opening_balance"),
        cents(F.when(busy, F.col("purchases")).otherwise(0.0)).alias("purchases"),
        cents(F.when(busy, F.col("refunds")).otherwise(0.0)).alias("refunds"),
        cents(F.col("balance")).alias("closing_balance"),
    )


def audit_sample(loaded: DataFrame, sample_size: int = 25, seed: str = "audit") -> DataFrame:
    """``sample_size`` random transactions of every tier and UTC month, the same ones however the data is stored.

    Each transaction draws a lot, the SHA-256 digest of ``seed:txn_id``, and the smallest lots are taken, so a
    larger sample contains the smaller one.  ``stratum_rows`` tells how many transactions the tier and month have.
    ``loaded`` holds one row per txn_id.
    """
    stratum = ("customer_category", "txn_month")
    lots = loaded.withColumns(
        {"txn_month": utc_month("transaction_date"), "lot": F.sha2(F.concat(F.lit(f"{seed}:"), F.col("txn_id").cast("string")), 256)}
    )
    # A busy tier is first cut down in 256 parts, so no task sorts all of it.
    part = Window.partitionBy(*stratum, F.substring("lot", 1, 2)).orderBy("lot")
    few = lots.withColumn("nth", F.row_number().over(part)).where(F.col("nth") <= sample_size)
    taken = few.withColumn("nth", F.row_number().over(Window.partitionBy(*stratum).orderBy("lot"))).where(F.col("nth") <= sample_size)
    sizes = lots.groupBy(*stratum).agg(F.count(F.lit(1)).alias("stratum_rows"))
    return taken.join(sizes, list(stratum)).select(
        *stratum, "txn_id", "customer_id", "customer_name", "transaction_date", "amount", "stratum_rows"
    )


def monthly_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Per UTC month, a summary of fixed size of the customers with a positive amount; months can be added one by one."""
    active = transactions.where("amount > 0 AND customer_id IS NOT NULL AND transaction_date IS NOT NULL")
    # Hashed first, because the sketch passes over empty texts.
    return active.groupBy(utc_month("transaction_date").alias("txn_month")).agg(
        F.theta_sketch_agg(F.xxhash64("customer_id"), SKETCH_LOG_SIZE).alias("customers")
    )


def active_in_both_months(sketches: DataFrame) -> DataFrame:
    """For any two months, about how many customers were active in both and in at least one of them.

    Reads only the summaries of :func:`monthly_customer_sketches`, one row a month.  Exact for up to some 16,000
    customers in either month.
    """
    first = sketches.select(F.col("txn_month").alias("month_a"), F.col("customers").alias("a"))
    second = sketches.select(F.col("txn_month").alias("month_b"), F.col("customers").alias("b"))
    return first.join(second, F.col("month_a") < F.col("month_b")).select(
        "month_a",
        "month_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("in_both"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_LOG_SIZE)).alias("in_either"),
    )
