"""Writing and reading back loaded tables.

A target is a folder of Parquet files (or another file format).  Spark's
commit protocol writes task output under ``_temporary`` and publishes it at
job commit, followed by a ``_SUCCESS`` marker; :func:`read_loaded` refuses a
folder without that marker, so a stopped load is never taken for a complete
one.  An ``overwrite`` replaces the whole target; ``dynamic`` partition
overwrite replaces only the partitions a write contains.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SAVE_MODES = ("append", "overwrite", "ignore", "errorifexists", "error", "default")


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint directory.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  When neither is set, a local session gets a fresh temporary
    folder; on a cluster every machine would have its own, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def check_mode(mode: str) -> str:
    m = mode.lower()
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return m


def save(
    df: DataFrame,
    path: str,
    mode: str = "append",
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
    compression: str | None = "snappy",
    partition_overwrite: str = "static",
) -> None:
    """Write ``df`` to a file target.

    ``mode`` is a Spark save mode; ``partition_overwrite="dynamic"`` with
    ``mode="overwrite"`` replaces only the partitions present in ``df``.
    """
    writer = df.write.format(fmt).mode(check_mode(mode))
    if compression and fmt in ("parquet", "orc", "json", "csv"):
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.option("partitionOverwriteMode", partition_overwrite)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Snappy-compressed Parquet to a folder."""
    save(df, path, mode=mode, fmt="parquet", compression="snappy")


def _state_location(path: str) -> str:
    return f"{path.rstrip('/')}/_load_state"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop filesystem of its scheme."""
    hadoop_path, fs = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def partitions_for(df: DataFrame, megabytes: int = 8) -> int:
    """How many partitions keep the work of one task the same however large the input of ``df`` is.

    One for every ``megabytes`` of the files it reads, and at least one for each core.
    """
    spark = df.sparkSession
    size = 0
    for file in df.inputFiles():
        path, fs = _filesystem(spark, spark.sparkContext._jvm.java.net.URI.create(file))
        size += fs.getFileStatus(path).getLen()
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / (megabytes << 20)))


def mark_load(spark: SparkSession, path: str, state: str, source: str = "") -> None:
    """Record ``loading`` before and ``committed`` after a load that publishes no ``_SUCCESS``
    marker of its own (dynamic partition overwrite).

    The record is one small file in a hidden folder of the target (readers of
    the data skip names starting with ``_``), replaced as a whole on each call.
    ``source`` names the complete rows being published, so a stopped load can be
    finished (see :func:`unfinished_source`).
    """
    if state not in ("loading", "committed"):
        raise ValueError(f"unknown load state {state!r}")
    hadoop_path, fs = _filesystem(spark, f"{_state_location(path)}/state")
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(f"{state} {datetime.now(timezone.utc).isoformat()} {source}\n".encode("utf-8")))
    finally:
        stream.close()


def _read_state(spark: SparkSession, path: str) -> list[str] | None:
    """State, time and source of the last recorded load."""
    hadoop_path, fs = _filesystem(spark, f"{_state_location(path)}/state")
    if not fs.exists(hadoop_path):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hadoop_path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").split(" ", 2)


def is_loaded(spark: SparkSession, path: str) -> bool:
    """True when the last load of ``path`` completed.

    A recorded load state decides when present; otherwise the ``_SUCCESS``
    marker that Spark writes at job commit.
    """
    state = _read_state(spark, path)
    if state is not None:
        return state[0] == "committed"
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def unfinished_source(spark: SparkSession, path: str) -> str | None:
    """Where the rows of a load lie that was stopped while it published them."""
    state = _read_state(spark, path)
    return state[2].strip() or None if state and state[0] == "loading" and len(state) > 2 else None


def read_loaded(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a target that a completed job committed; raise if the last load did not finish."""
    if not is_loaded(spark, path):
        raise RuntimeError(f"target {path} has no completed load")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def save_micro_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Write one micro-batch of a stream as a partition of its own, ``micro_batch``.

    The partition is published as a whole, and a micro-batch that runs again after a stop replaces it.
    """
    rows = batch.withColumn("micro_batch", F.lit(batch_id).cast("long"))
    save(rows, target, mode="overwrite", partition_by=["micro_batch"], partition_overwrite="dynamic")


def read_streamed(spark: SparkSession, target: str, schema: StructType | str) -> DataFrame:
    """What a stream has written to ``target`` so far; no rows if that is nothing yet."""
    nothing = spark.createDataFrame([], schema)
    if not path_exists(spark, target):
        return nothing
    return spark.read.schema(nothing.schema).parquet(target).select(nothing.columns)


def count_rows(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> int:
    """Rows the target holds, counted by Spark over the stored files."""
    return read_loaded(spark, path, fmt, schema).agg(F.count(F.lit(1))).first()[0]


def count_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One-row DataFrame ``total_records``: the rows the target holds."""
    return read_loaded(spark, path, fmt).agg(F.count(F.lit(1)).alias("total_records"))
