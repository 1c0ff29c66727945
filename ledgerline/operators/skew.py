"""Skew handling: finding heavy join keys and spreading them.

A single customer key may hold a large share of all transactions.  In a
shuffle join or grouping on that key, every one of its rows lands in one
task.  The tools here find such keys with a pre-aggregated count (whose
result is bounded: at most ``1 / min_share`` keys can reach ``min_share``)
or with a one-pass bounded-memory sketch, and join on ``(key, salt)`` so the
rows of a hot key are spread over many tasks while the few matching rows of
the other side are copied once per salt.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.config import SALT_BUCKETS
from ledgerline.functions.keys import bucket_of, row_hash
from ledgerline.sources.sinks import scratch_root

_SALT = "__salt"


def key_counts(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows per key value (null is one group); partial counts are combined map-side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))


def total_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]


def hot_key_report(df: DataFrame, key: str = "customer_id", min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows: ``key, row_count, share``.

    Values differing in case or spaces are different keys; null ids form one
    group.  The total is one scalar computed first.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    total = total_rows(df)
    counts = key_counts(df, key)
    if total == 0:
        return counts.withColumn("share", F.lit(None).cast("double")).limit(0)
    threshold = math.ceil(min_share * total - 1e-9)
    return counts.where(F.col("row_count") >= F.lit(threshold)).withColumn(
        "share", F.col("row_count") / F.lit(float(total))
    ).where(F.col("share") >= F.lit(min_share))


def plan_salting(
    df: DataFrame,
    key: str = "customer_id",
    min_share: float = 0.01,
    min_buckets: int = SALT_BUCKETS,
    rows_per_bucket: int = 2_000_000,
) -> dict[str, int]:
    """Hot keys of ``df`` and the number of salt buckets for each.

    A key is hot when it holds at least ``min_share`` of the rows; the
    result therefore has at most ``1 / min_share`` entries and is safe to
    bring to the driver.  Each hot key gets enough buckets that one bucket
    holds about ``rows_per_bucket`` rows, and at least ``min_buckets``.
    Null keys never match in a join and are left out.
    """
    rows = hot_key_report(df.select(key), key, min_share).where(F.col(key).isNotNull()).collect()
    return {
        r[key]: max(min_buckets, math.ceil(r["row_count"] / rows_per_bucket)) for r in rows
    }


def _buckets_column(key: Column, hot: Mapping[str, int]) -> Column:
    """Salt buckets of a key: its entry in ``hot``, else 1 (a CASE chain, or a literal map for many keys)."""
    if not hot:
        return F.lit(1)
    if len(hot) > 16:
        pairs = [F.lit(x) for kv in hot.items() for x in kv]
        return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(1))
    expr = None
    for k, n in hot.items():
        expr = F.when(key == F.lit(k), F.lit(n)) if expr is None else expr.when(key == F.lit(k), F.lit(n))
    return expr.otherwise(F.lit(1))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "customer_id",
    hot_keys: Mapping[str, int] | None = None,
    how: str = "inner",
    spread_by: Column | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Equi-join on ``key`` with each hot key's left rows spread over its buckets.

    A left row of hot key ``k`` gets salt ``hash(row) mod buckets[k]``; every
    right row of ``k`` is copied once per salt; all other rows use salt 0.
    Each left row therefore meets exactly the right rows it would meet in the
    plain join, so the result is the same multiset.  The salt is a
    deterministic hash, not ``rand()``, so a recomputed task reproduces it.
    ``how`` may be ``inner``, ``left`` or ``left_anti``; the latter two keep rows
    with a null key, which match nothing and are spread over all partitions.  ``hint`` (``shuffle_hash`` or
    ``merge``) keeps Spark from broadcasting the right side, so the join
    shuffles on ``(key, salt)`` and each bucket of a hot key is its own task.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError("salted_join supports inner, left and left_anti joins")
    hot = dict(hot_keys or {})
    if not hot and how == "inner":
        return left.join(right.hint(hint) if hint else right, on=key, how=how)
    k_left = F.col(key)
    n_left = _buckets_column(k_left, hot)
    if how != "inner":
        partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_left = F.when(k_left.isNull(), F.lit(partitions)).otherwise(n_left)
    by = spread_by if spread_by is not None else row_hash(left)
    salted_left = left.withColumn(_SALT, bucket_of(by, n_left))
    n_right = _buckets_column(F.col(key), hot)
    salted_right = right.withColumn(_SALT, F.explode(F.sequence(F.lit(0), n_right - 1)))
    if hint:
        salted_right = salted_right.hint(hint)
    return salted_left.join(salted_right, on=[key, _SALT], how=how).drop(_SALT)


# ---------------------------------------------------------------------------
# One-pass heavy hitters with bounded memory (Misra-Gries summaries).
# ---------------------------------------------------------------------------

_SUMMARY_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("is_null", LongType()),
        StructField("counter", LongType()),
        StructField("part_rows", LongType()),
        StructField("part_sum", LongType()),
    ]
)


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary over Arrow batches of one key column.

    Keeps at most ``capacity`` counters.  For every key the kept counter c
    satisfies ``true - (n - sum(counters)) / (capacity + 1) <= c <= true``.
    Emits the counters plus one bookkeeping row with the partition's row
    count ``n`` and counter sum.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        rows = 0
        for pdf in batches:
            col = pdf.iloc[:, 0]
            rows += len(col)
            batch = col.fillna("\x00null").value_counts(sort=False)
            for k, c in batch.items():
                counters[k] = counters.get(k, 0) + int(c)
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest counter from all and keep the positives.
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: c - cut for k, c in counters.items() if c > cut}
        keys = list(counters)
        out = pd.DataFrame(
            {
                "key": [None if k == "\x00null" else k for k in keys],
                "is_null": [1 if k == "\x00null" else 0 for k in keys],
                "counter": [counters[k] for k in keys],
                "part_rows": [0] * len(keys),
                "part_sum": [0] * len(keys),
            }
        )
        book = pd.DataFrame(
            {"key": [None], "is_null": [-1], "counter": [0], "part_rows": [rows], "part_sum": [sum(counters.values())]}
        )
        yield pd.concat([out, book], ignore_index=True)

    return summarize


def approx_hot_keys(
    df: DataFrame,
    key: str = "customer_id",
    min_share: float = 0.01,
    capacity: int = 1000,
) -> DataFrame:
    """Heavy keys in one pass over ``df`` with bounded memory per task.

    Every task keeps a Misra-Gries summary of at most ``capacity`` counters;
    the summaries (at most ``capacity`` rows per task) are summed by key.  With
    N rows and S the sum of kept counters, ``est_rows = counter + (N - S) /
    (capacity + 1)`` is never below the true count and at most ``N /
    (capacity + 1)`` above it.  Keys with ``est_rows >= min_share * N`` are
    returned, so every key with true share ``>= min_share`` is found and no
    key below ``min_share - 1 / (capacity + 1)`` is.  Null ids are one key.
    Columns: ``key, est_rows, est_share``.
    """
    summaries = df.select(F.col(key).cast("string")).mapInPandas(_misra_gries(capacity), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("key", "is_null").agg(
        F.sum("counter").alias("counter"), F.sum("part_rows").alias("rows"), F.sum("part_sum").alias("kept")
    )
    # The merged summaries are small (at most ``capacity`` rows per task); keep
    # them in the shared checkpoint folder so the scan runs once.
    scratch_root(df.sparkSession)  # a local session without a checkpoint folder gets one
    merged = merged.checkpoint(eager=True)
    book = merged.where(F.col("is_null") == -1).agg(F.sum("rows").alias("n"), F.sum("kept").alias("s")).first()
    n, s = (book["n"] or 0), (book["s"] or 0)
    slack = (n - s) // (capacity + 1)
    counters = merged.where(F.col("is_null") >= 0)
    est = counters.withColumn("est_rows", F.col("counter") + F.lit(slack))
    result = est.where(F.col("est_rows") >= F.lit(min_share * n)) if n else est.limit(0)
    return result.select(
        F.col("key").alias(key),
        F.col("est_rows").cast("long").alias("est_rows"),
        (F.col("est_rows") / F.lit(float(n) if n else 1.0)).alias("est_share"),
    )


def anti_join_split(
    left: DataFrame,
    right: DataFrame,
    key: str = "customer_id",
    hot_keys=None,
) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right`` (null keys never match).

    ``left`` is read once.  Unless ``right`` is broadcast, the rows of hot keys
    and of null keys are spread over many tasks.
    """
    keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    return planned_join(left, keys, key, hot_keys, how="left_anti").select(*left.columns)


# ---------------------------------------------------------------------------
# Choosing the join: size-checked broadcast, else salted shuffle join
# ---------------------------------------------------------------------------

# Bytes counted per row on top of its string lengths when sizing a broadcast.
_ROW_OVERHEAD_BYTES = 48


def broadcast_limit(spark, default: int = 10 * 1024 * 1024) -> int:
    """The session's broadcast threshold in bytes (``-1`` disables broadcasting)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(default))
    raw = str(raw).strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw)


def measured_size(df: DataFrame, limit_bytes: int) -> int | None:
    """Estimated bytes of ``df`` if it fits ``limit_bytes``, else None.

    One aggregation counts the rows and sums the bytes of their strings; every
    task sends one row.  The estimate is string bytes plus a fixed per-row overhead.
    """
    if limit_bytes <= 0:
        return None
    fixed = sum(8 for f in df.schema.fields if f.dataType.typeName() != "string")
    chars = F.lit(0)
    for f in df.schema.fields:
        if f.dataType.typeName() == "string":
            chars = chars + F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(chars).alias("chars")).first()
    size = (row["chars"] or 0) + row["n"] * (_ROW_OVERHEAD_BYTES + fixed)
    return size if size <= limit_bytes else None


class JoinPlan:
    """How to join a large side to a dimension: broadcast it, or salt hot keys in a shuffle join."""

    def __init__(self, broadcast: bool, hot_keys: Mapping[str, int] | None = None):
        self.broadcast = broadcast
        self.hot_keys = dict(hot_keys or {})

    def __repr__(self) -> str:
        return f"JoinPlan(broadcast={self.broadcast}, hot_keys={self.hot_keys})"


def plan_join(
    large: DataFrame,
    small: DataFrame,
    key: str = "customer_id",
    limit_bytes: int | None = None,
    detect=None,
) -> JoinPlan:
    """Broadcast ``small`` when its measured size is under the limit; otherwise find hot keys of ``large``.

    ``detect`` is a function of ``large`` returning ``{key: buckets}``.
    """
    limit = broadcast_limit(small.sparkSession) if limit_bytes is None else limit_bytes
    if measured_size(small, limit) is not None:
        return JoinPlan(broadcast=True)
    hot = detect(large) if detect is not None else plan_salting(large, key)
    return JoinPlan(broadcast=False, hot_keys=hot)


def as_plan(hot_keys: "Mapping[str, int] | JoinPlan | None") -> JoinPlan:
    """A join plan from a plan or from a ``{key: buckets}`` mapping of hot keys."""
    return hot_keys if isinstance(hot_keys, JoinPlan) else JoinPlan(broadcast=False, hot_keys=hot_keys)


def planned_join(left: DataFrame, right: DataFrame, key: str, plan, how: str = "inner") -> DataFrame:
    """Join as planned: broadcast hash join on ``key``, or the salted join (``plan`` may be a mapping)."""
    plan = as_plan(plan)
    if plan.broadcast:
        return left.join(F.broadcast(right), on=key, how=how)
    return salted_join(left, right, key, plan.hot_keys, how=how)
