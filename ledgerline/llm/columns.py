"""Helpers shared by the Arrow-batched operators: blocks of text, groups of sorted rows, scratch tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.sinks import new_location
from ledgerline.sources.tables import read_table


def text_blocks(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as UTF-8, at most ``max_bytes`` at a time (one row may be longer).

    Yields (first row, end row, bytes, offsets): row ``first + i`` is ``bytes[offsets[i]:offsets[i + 1]]``.
    A null text is empty.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``rows`` at a time, so that what is made from a batch stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: int = 1, max_rows: int | None = None) -> Iterator[pa.Table]:
    """Rows of sorted batches that agree in their first ``keys`` (integer, non-null) columns, one table per group.

    With ``max_rows``, a group comes in several tables, each of little more than so many rows.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        change = np.zeros(batch.num_rows, bool)
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        here = tuple(c[0] for c in cols)
        change[0] = last is not None and here != last
        cuts = [*np.flatnonzero(change), batch.num_rows]
        if cuts[0]:
            held.append(batch.slice(0, cuts[0]))
        for a, b in zip(cuts, cuts[1:]):
            if held:
                yield pa.Table.from_batches(held)
            held = [batch.slice(a, b - a)]
        last = tuple(c[-1] for c in cols)
        if max_rows and sum(b.num_rows for b in held) >= max_rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def limit_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand texts to Python so many rows at a time: the default of 10,000 takes much memory with long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def read_texts(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A table with a column of long texts."""
    limit_batches(spark)
    return read_table(spark, tables_dir, name)


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder and read it back, so later steps neither
    recompute it nor depend on the executors that made it."""
    path = new_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
