"""Cumulative counts over the ordered values of a group, without one task per group.

Ranks and percentiles need, for every value of a group, how many rows of the
group have a smaller (or larger) value.  A window partitioned by the group
alone sends a whole large group to one task.  Here the values of a group are
cut into order-preserving blocks on a logarithmic scale (``per_octave``
blocks per doubling of the magnitude, so a group has at most a few thousand
blocks whatever its size): a window inside each (group, block) counts
within the block, a window over the small table of block totals gives each
block's offset, and a join on (group, block) adds the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TOP_BLOCK = 1 << 40


def value_block(value: str | Column, per_octave: int = 64) -> Column:
    """Order-preserving block of a double: ``sign(v) * floor(log2(1 + |v|) * per_octave)``.

    Larger values never fall in a smaller block; NaN (largest in Spark's
    ordering) gets the top block, infinity the one below.
    """
    v = F.col(value) if isinstance(value, str) else value
    magnitude = F.floor(F.log2(F.lit(1.0) + F.abs(v)) * F.lit(per_octave))
    block = F.signum(v).cast("long") * F.least(magnitude.cast("long"), F.lit(_TOP_BLOCK - 1))
    return F.when(F.isnan(v), F.lit(_TOP_BLOCK)).otherwise(block)


def cumulative_counts(
    counted: DataFrame,
    group: Sequence[str],
    value: str,
    count: str,
    descending: bool = False,
    output: str = "cum_count",
    total: str | None = None,
    per_octave: int = 64,
) -> DataFrame:
    """Add ``output``: the sum of ``count`` over the group's rows whose value comes at or before this one.

    ``counted`` has one row per (group, value) with its row ``count`` (at
    least 1, as produced by a ``groupBy(...).count()``); ``descending``
    orders largest first.  With ``total`` the group's whole
    count is added too.
    """
    group = list(group)
    order = F.col(value).desc() if descending else F.col(value).asc()
    blocks = counted.withColumn("__block", value_block(value, per_octave))
    inside = Window.partitionBy(*group, "__block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = blocks.withColumn("__local", F.sum(count).over(inside))
    # A block's total is its largest running count (counts are positive); taken from
    # the windowed rows, which are already partitioned by (group, block).
    sums = local.groupBy(*group, "__block").agg(F.max("__local").alias("__block_n"))
    block_order = F.col("__block").desc() if descending else F.col("__block").asc()
    before = Window.partitionBy(*group).orderBy(block_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("__offset", F.coalesce(F.sum("__block_n").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("__block_n").over(Window.partitionBy(*group)))
    keep = [*group, "__block", "__offset"] + ([total] if total else [])
    joined = local.join(offsets.select(*keep), [*group, "__block"])
    return joined.withColumn(output, F.col("__offset") + F.col("__local")).drop("__block", "__offset", "__local")
