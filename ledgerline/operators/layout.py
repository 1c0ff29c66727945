"""Physical layout: salts, salted redistribution, output width and caching."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame

from ledgerline.config import OUTPUT_PARTITIONS, SALT_BUCKETS, SALTED_PARTITIONS
from ledgerline.functions.keys import row_hash, salt_column


def salt_key(
    df: DataFrame,
    key: str = "customer_id",
    buckets: int = SALT_BUCKETS,
    by: Column | None = None,
    output: str = "salt",
    hash_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``<key>_<0..buckets-1>``, null when the key is null.

    The bucket is ``by`` (default: a hash of the whole row) modulo
    ``buckets``, so the same input always gets the same salt and a key with
    many distinct rows spreads evenly over all buckets.
    """
    spread = by if by is not None else row_hash(df, hash_columns)
    return df.withColumn(output, salt_column(key, spread, buckets))


def repartition_salted(
    df: DataFrame,
    key: str = "customer_id",
    partitions: int = SALTED_PARTITIONS,
    buckets: int = SALT_BUCKETS,
    by: Column | None = None,
) -> DataFrame:
    """Hash-partition rows ``partitions`` ways by their salt; rows and columns unchanged.

    Equal salts share a partition and a hot key spreads over up to
    ``buckets`` partitions.  An explicit partition count is kept by adaptive
    execution (it does not coalesce a repartition by number).
    """
    salted = salt_key(df, key, buckets, by=by, output="__salt")
    return salted.repartition(partitions, "__salt").drop("__salt")


def coalesce_output(df: DataFrame, partitions: int = OUTPUT_PARTITIONS) -> DataFrame:
    """At most ``partitions`` partitions, merged without a shuffle (never raises the count)."""
    return df.coalesce(partitions)


@contextmanager
def cache_scope(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for a block of work and release it when the block ends, also on error.

    Blocks that read an input several times use the yielded DataFrame; the
    cache is filled by the first action inside the block.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist(blocking=True)
