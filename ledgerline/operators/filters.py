"""Row filters of the job's extracts.

Each is a plain ``where`` on a stored column, so Catalyst pushes it into the
Parquet scan (or the JDBC query) and skips row groups by their statistics.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import DEFAULT_BATCH_DATE
from ledgerline.functions.dates import as_instants, not_before


def filter_since(
    df: DataFrame, batch_date: str | date | datetime = DEFAULT_BATCH_DATE, column: str = "transaction_date"
) -> DataFrame:
    """Keep rows with ``column >= batch_date`` (00:00 UTC, inclusive); null dates drop."""
    return df.where(not_before(df, column, batch_date))


def filter_positive_amount(df: DataFrame, column: str = "amount") -> DataFrame:
    """Keep rows with ``column > 0``; zero, negative and null drop, NaN (largest) is kept."""
    return df.where(F.col(column) > F.lit(0.0))


def filter_active(df: DataFrame, column: str = "active") -> DataFrame:
    """Keep rows whose flag is true; false and null drop."""
    return df.where(F.col(column) == F.lit(True))


def scan_transactions(
    df: DataFrame,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    columns: tuple[str, ...] = ("customer_id", "transaction_date", "amount"),
) -> DataFrame:
    """Incremental extract: transactions on or after ``batch_date`` with a positive amount."""
    return as_instants(filter_positive_amount(filter_since(df, batch_date)), "transaction_date").select(*columns)


def scan_active_customers(df: DataFrame, columns: tuple[str, ...] = ("customer_id", "customer_name")) -> DataFrame:
    """Dimension extract: id and name of every active customer row, repeats kept."""
    return filter_active(df).select(*columns)
