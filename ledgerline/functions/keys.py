"""Key expressions: salts for hot keys and the normal form of customer ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Deterministic 64-bit hash of a row's values (all columns by default).

    Used instead of ``rand()`` wherever rows are spread: a recomputed task
    after a lost executor gets the same value, and filters above it can still
    be pushed down to the scan.
    """
    cols = list(columns) if columns else list(df.columns)
    return F.xxhash64(*[F.col(c) for c in cols])


def bucket_of(by: Column, buckets: int | Column) -> Column:
    """Bucket number 0..buckets-1 of a hash or integer column."""
    n = F.lit(buckets) if isinstance(buckets, int) else buckets
    return F.pmod(by, n.cast("long")).cast("int")


def salt_column(key: str | Column, by: Column, buckets: int) -> Column:
    """``<key>_<bucket>``; null when the key is null.

    ``concat`` (not ``concat_ws``) keeps a null key null.
    """
    col = F.col(key) if isinstance(key, str) else key
    return F.concat(col, F.lit("_"), bucket_of(by, buckets).cast("string"))


def id_normal_form(key: str | Column) -> Column:
    """Customer id with leading and trailing white space removed, then upper case."""
    col = F.col(key) if isinstance(key, str) else key
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
