"""Reports over the log of job runs: parameter validation, restart planning, outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import batch_start
from ledgerline.operators.profile import floor_div
from ledgerline.operators.skew import planned_join

# Run outcomes, compared upper-cased.
RUN_STATUSES = ("SUCCEEDED", "FAILED", "STOPPED", "RUNNING")


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Each run once: repeated run records are identical, so one per run_id is kept."""
    return runs.dropDuplicates(["run_id"])


def validate_batch_dates(runs: DataFrame) -> DataFrame:
    """Per run: the requested batch_date as stored, whether it is valid, and the instant it names."""
    start = batch_start("batch_date")
    return distinct_runs(runs).select(
        "run_id", "batch_date", start.isNotNull().alias("is_valid"), start.alias("batch_start")
    )


def pending_batches(runs: DataFrame) -> DataFrame:
    """Valid batch starts that no run has completed: attempts, latest status and start.

    A batch is done when any of its runs succeeded (status compared
    ignoring case).  The latest run is the one with the latest ``started_at``,
    ties to the larger run_id.
    """
    valid = distinct_runs(runs).withColumn("batch_start", batch_start("batch_date")).where(
        F.col("batch_start").isNotNull()
    )
    status = F.upper("status")
    return (
        valid.groupBy("batch_start")
        .agg(
            F.max((status == F.lit("SUCCEEDED")).cast("int")).alias("__done"),
            F.count_distinct("run_id").alias("attempts"),
            F.max(F.struct("started_at", "run_id", status.alias("s"))).alias("__last"),
        )
        .where(F.col("__done") == 0)
        .select(
            "batch_start",
            "attempts",
            F.col("__last.s").alias("last_status"),
            F.col("__last.started_at").alias("last_started_at"),
        )
    )


def job_run_stats(runs: DataFrame) -> DataFrame:
    """Per job: runs, outcome counts and mean duration of finished runs in seconds."""
    status = F.upper("status")
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    counts = [F.count_if(status == F.lit(s)).alias(s.lower()) for s in RUN_STATUSES]
    return (
        distinct_runs(runs)
        .groupBy("job_name")
        .agg(F.count_distinct("run_id").alias("runs"), *counts, F.avg(seconds).alias("avg_duration_seconds"))
    )


def _bin(micros: Column, seconds: int) -> Column:
    return floor_div(micros, seconds * 1_000_000)


def arrivals_by_bin(transactions: DataFrame, bin_seconds: int = 3600) -> DataFrame:
    """(txn_id, ingested_at) with the number of the ``bin_seconds`` in which the row landed."""
    return transactions.select("txn_id", "ingested_at", _bin(F.unix_micros("ingested_at"), bin_seconds).alias("bin"))


def finished_runs_by_bin(runs: DataFrame, bin_seconds: int = 3600) -> DataFrame:
    """Every run with a start and an end, once for each of the ``bin_seconds`` that it touched."""
    timed = distinct_runs(runs).where(F.col("started_at") < F.col("ended_at")).select("run_id", "job_name", "started_at", "ended_at")
    last = F.unix_micros("ended_at") - F.lit(1)
    return timed.withColumn("bin", F.explode(F.sequence(_bin(F.unix_micros("started_at"), bin_seconds), _bin(last, bin_seconds))))


def runs_during_arrival(arrivals: DataFrame, finished: DataFrame, hot_keys=None) -> DataFrame:
    """Every transaction row that landed while a run was under way, with that run.

    A run is under way from ``started_at``, inclusive, to ``ended_at``, exclusive.  Both sides come in time bins
    (:func:`arrivals_by_bin`, :func:`finished_runs_by_bin`).  A row has one bin and a run each of its bins once, so a
    pair meets once, and rows are compared only with the runs of their own bin.
    """
    under_way = (F.col("started_at") <= F.col("ingested_at")) & (F.col("ingested_at") < F.col("ended_at"))
    return planned_join(arrivals, finished, "bin", hot_keys).where(under_way).select(
        "txn_id", "ingested_at", "run_id", "job_name", "started_at", "ended_at"
    )
