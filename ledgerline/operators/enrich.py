"""Enrichment steps: customer join, tier, status, run time and output projection."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import CUSTOMER_TIERS, DEFAULT_CATEGORY, OUTPUT_COLUMNS, STATUS_PROCESSED
from ledgerline.functions.tiers import categorize_with_rule, category_column, tier_rule

JOIN_HINTS = (None, "broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")


def join_customers(
    transactions: DataFrame,
    customers: DataFrame,
    key: str = "customer_id",
    hint: str | None = None,
) -> DataFrame:
    """Inner equi-join on ``key``, key kept once.

    Exact string equality: case and spaces matter and null never matches.
    Repeated customer rows multiply transactions.  Without a hint Spark
    broadcasts the customer side only when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both
    sides; adaptive execution re-plans from runtime sizes and splits skewed
    partitions.  Use :func:`ledgerline.operators.skew.salted_join` to spread
    known hot keys explicitly.
    """
    if hint not in JOIN_HINTS:
        raise ValueError(f"unknown join hint {hint!r}")
    right = customers.hint(hint) if hint else customers
    return transactions.join(right, on=key, how="inner")


def lookup_category(
    df: DataFrame,
    key: str = "customer_id",
    output: str = "customer_category",
    mapping: Mapping[str, str] = CUSTOMER_TIERS,
    default: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Add the tier of ``key`` from a fixed mapping, ``default`` otherwise; row count unchanged."""
    return df.withColumn(output, category_column(key, mapping, default))


def udf_category(
    df: DataFrame,
    rule: Callable = tier_rule,
    mapping: Mapping[str, str] = CUSTOMER_TIERS,
    key: str = "customer_id",
    output: str = "customer_category",
) -> DataFrame:
    """The tier lookup done by a user rule over a mapping shared with all workers.

    For rules that are not a plain dictionary; the dictionary case should use
    :func:`lookup_category`, which stays in generated JVM code.
    """
    return categorize_with_rule(df, rule, mapping, key, output)


def stamp_status(df: DataFrame, status: str = STATUS_PROCESSED, column: str = "status") -> DataFrame:
    """Add a constant status to every row."""
    return df.withColumn(column, F.lit(status))


def run_instant(run_ts: datetime | None = None) -> datetime:
    """The instant a run stamps on its rows: ``run_ts`` if pinned, else now (UTC, microseconds)."""
    ts = run_ts or datetime.now(timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts


def stamp_time(df: DataFrame, run_ts: datetime | None = None, column: str = "processing_timestamp") -> DataFrame:
    """Add one run instant shared by all rows.

    With ``run_ts`` the value is pinned; otherwise ``current_timestamp()``,
    which Spark fixes once per query, so every row and every retried task of
    the query gets the same value.
    """
    value = F.lit(run_instant(run_ts)) if run_ts is not None else F.current_timestamp()
    return df.withColumn(column, value)


def project_output(df: DataFrame, columns: Sequence[str] = OUTPUT_COLUMNS) -> DataFrame:
    """Select the output columns in their fixed order, dropping working columns."""
    return df.select(*columns)
