"""Bursts and matches along the time of each customer, whatever share of the rows one customer has.

Rows are sorted by key and time and cut into blocks of about equal size, so a busy key lies in several
blocks and no task gets all of it.  Every block is solved by itself.  What its borders leave open,
at most a few rows per key and block or those that found no partner, is solved over all blocks afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.sinks import new_location, partitions_for, save


def in_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with a ``block`` number that rises with (keys, order); blocks have about the same number of rows.

    There are more blocks in a larger input, not larger ones.  The rows of a key in one block share a partition.

    The rows are written to the shared scratch folder once, because where the cuts fall depends on a sample.
    """
    blocks = partitions_for(df)
    placed = df.repartitionByRange(blocks, *keys, *order).withColumn("block", F.spark_partition_id())
    path = new_location(df.sparkSession, "blocks")
    save(placed, path)
    return df.sparkSession.read.schema(placed.schema).parquet(path).repartition(blocks, *keys, "block")


def match_refunds(current: DataFrame) -> DataFrame:
    """Each refund (negative amount) with the latest purchase of the same customer and amount before it that no earlier refund took.

    ``current`` holds one row per transaction with non-null customer_id and transaction_date and a finite
    amount; zero amounts drop.  Rows go by transaction_date, then txn_id.

    Purchases and refunds of one amount pair up like brackets.  A purchase raises the number of open purchases to
    some level and the refund that takes it lowers it from there again, so the two are neighbours among the rows of their level.
    Pairs inside a block are found first.  Only rows left without a partner meet across blocks, at most two per block and level.
    """
    key, order = ("customer_id", "size"), ("transaction_date", "txn_id")
    sign = F.signum("amount").cast("int")
    rows = in_blocks(
        current.where(F.col("amount") != 0).select("txn_id", "customer_id", "transaction_date", "amount", F.abs("amount").alias("size"), sign.alias("sign")), key, order
    )
    # Before a refund, the count is one higher than after it.
    level = F.sum("sign").over(Window.partitionBy(*key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) + (F.col("sign") < 0).cast("int")
    purchase = F.when(F.col("sign") > 0, F.struct("txn_id", "transaction_date"))

    def paired(df: DataFrame, *within: str) -> DataFrame:
        at_level = Window.partitionBy(*key, *within, "level").orderBy(*order)
        return df.withColumns({"purchase": F.lag(purchase).over(at_level), "taken": F.lead("sign").over(at_level) < 0})

    local = paired(rows.withColumn("level", level), "block")
    in_order = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = rows.groupBy(*key, "block").agg(F.sum("sign").alias("net")).withColumn("before", F.coalesce(F.sum("net").over(in_order), F.lit(0))).drop("net")
    is_refund = F.col("sign") < 0
    alone = local.where((is_refund & F.col("purchase").isNull()) | (~is_refund & F.coalesce(~F.col("taken"), F.lit(True))))
    across = paired(alone.drop("purchase", "taken").join(opened, [*key, "block"]).withColumn("level", F.col("level") + F.col("before")))
    found = local.where(is_refund & F.col("purchase").isNotNull()).unionByName(across.where(is_refund), allowMissingColumns=True)
    return found.select(
        F.col("txn_id").alias("refund_txn_id"), "customer_id", F.col("transaction_date").alias("refund_date"), F.col("amount").alias("refund_amount"),
        F.col("purchase.txn_id").alias("purchase_txn_id"), F.col("purchase.transaction_date").alias("purchase_date"),
    )


def _sessions(df: DataFrame, keys: Sequence[str], pause_seconds: float) -> DataFrame:
    """Rows (session_start, session_end, txn_count, purchase_total) joined into sessions while pauses are short."""
    in_time = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    pause = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_time))
    starts = df.withColumn("starts", F.coalesce(pause >= F.lit(int(pause_seconds * 1_000_000)), F.lit(True)).cast("int"))
    return starts.withColumn("nth", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*keys, "nth").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("txn_count").alias("txn_count"), F.sum("purchase_total").alias("purchase_total"),
    )


def customer_sessions(current: DataFrame, pause_seconds: float = 1800) -> DataFrame:
    """Bursts of each customer's transactions in which every one comes less than ``pause_seconds`` after the one before.

    ``current`` holds one row per transaction with non-null customer_id and transaction_date.  Returns customer_id,
    session_start, session_end, txn_count and purchase_total, the sum of the finite positive amounts.

    Only the first and the last session of a customer in a block can go on in another one.
    """
    amount = F.col("amount")
    spent = F.when((amount > 0) & (amount < float("inf")), amount).otherwise(0.0)
    rows = in_blocks(current.select("customer_id", "transaction_date", spent.alias("purchase_total"), "txn_id"), ["customer_id"], ["transaction_date", "txn_id"])
    single = rows.select("customer_id", "block", F.col("transaction_date").alias("session_start"), F.col("transaction_date").alias("session_end"), F.lit(1).alias("txn_count"), "purchase_total")
    local = _sessions(single, ["customer_id", "block"], pause_seconds)
    local = local.withColumn("last", F.max("nth").over(Window.partitionBy("customer_id", "block")))
    at_border = F.col("nth").isin(1) | (F.col("nth") == F.col("last"))
    columns = ("customer_id", "session_start", "session_end", "txn_count", "purchase_total")
    open_ended = local.where(at_border).select(*columns).repartition(partitions_for(current), "customer_id")
    return local.where(~at_border).select(*columns).unionByName(_sessions(open_ended, ["customer_id"], pause_seconds).select(*columns))
