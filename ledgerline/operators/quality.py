"""Validity flags, run counters, quarantine rules and input schema checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ledgerline.config import DEFAULT_BATCH_DATE
from ledgerline.functions.dates import utc_instant


def flag_valid(df: DataFrame, amount: str = "amount", column: str = "is_valid") -> DataFrame:
    """Add ``is_valid``: 1 when ``amount`` is present, else 0.  Zero, negative and NaN are valid."""
    return df.withColumn(column, F.col(amount).isNotNull().cast("int"))


def validity_metrics(amount: str = "amount") -> list[Column]:
    """The two run counters as aggregate expressions."""
    return [
        F.count_if(F.col(amount).isNull()).alias("invalid_records"),
        F.count(F.col(amount)).alias("processed_records"),
    ]


def count_validity(df: DataFrame, amount: str = "amount") -> DataFrame:
    """One row ``invalid_records, processed_records``; zeros on empty input."""
    return df.agg(*validity_metrics(amount))


def observe_validity(df: DataFrame, amount: str = "amount", name: str | None = None) -> tuple[DataFrame, Observation]:
    """Attach the two counters to ``df`` so the next action (the write) counts them in the same pass.

    Put this directly before the write and read ``observation.get`` after it.
    """
    obs = Observation(name) if name else Observation()
    return df.observe(obs, *validity_metrics(amount)), obs


# ---------------------------------------------------------------------------
# Quarantine: the first rule a transaction breaks.
# ---------------------------------------------------------------------------

# Quarantine reasons in the order they are checked.
QUARANTINE_REASONS = (
    "null_customer_id",
    "unknown_customer",
    "null_transaction_date",
    "before_batch_date",
    "null_amount",
    "non_positive_amount",
)
LOADED = "loaded"


def classify_transactions(
    transactions: DataFrame,
    active_ids: DataFrame,
    batch_date: str | date | datetime = DEFAULT_BATCH_DATE,
    key: str = "customer_id",
    hot_keys=None,
    output: str = "reason",
) -> DataFrame:
    """Add ``reason``: the first rule a row breaks, or ``loaded``.

    ``active_ids`` holds the ids of active customers (repeats allowed); it is
    reduced to distinct ids, so the membership join never multiplies rows.
    ``hot_keys`` is a :class:`~ledgerline.operators.skew.JoinPlan` or a
    ``{key: buckets}`` mapping of keys to spread over salt buckets.
    """
    from ledgerline.operators.skew import planned_join

    known = active_ids.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__known", F.lit(True))
    flagged = planned_join(transactions, known, key, hot_keys, how="left")
    start = utc_instant(batch_date)
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_customer_id"))
        .when(F.col("__known").isNull(), F.lit("unknown_customer"))
        .when(F.col("transaction_date").isNull(), F.lit("null_transaction_date"))
        .when(F.col("transaction_date") < start, F.lit("before_batch_date"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(~(F.col("amount") > F.lit(0.0)), F.lit("non_positive_amount"))
        .otherwise(F.lit(LOADED))
    )
    return flagged.withColumn(output, reason).drop("__known").select(*transactions.columns, output)


def quarantine_invalid(classified: DataFrame, reason: str = "reason") -> DataFrame:
    """Rows that break a rule, with their reason."""
    return classified.where(F.col(reason) != F.lit(LOADED))


def validity_by_reason(classified: DataFrame, reason: str = "reason") -> DataFrame:
    """Rows per reason, ``loaded`` included; the counts add up to the input rows."""
    return classified.groupBy(reason).agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------------------
# Input schema check
# ---------------------------------------------------------------------------

# Columns the job needs: (table, column, Spark type name).
REQUIRED_COLUMNS = (
    ("transaction_log", "customer_id", "string"),
    ("transaction_log", "transaction_date", "timestamp"),
    ("transaction_log", "amount", "double"),
    ("customers", "customer_id", "string"),
    ("customers", "customer_name", "string"),
    ("customers", "active", "boolean"),
)
# Alternative types accepted for a column.
ACCEPTED_ALTERNATIVES = {("transaction_log", "transaction_date"): ("timestamp_ntz",)}

SCHEMA_CHECK_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("expected_type", StringType(), False),
        StructField("found_type", StringType(), True),
        StructField("ok", BooleanType(), False),
    ]
)


def schema_check_rows(
    inputs: Mapping[str, DataFrame],
    required: Sequence[tuple[str, str, str]] = REQUIRED_COLUMNS,
) -> list[tuple]:
    """Compare the inputs' declared schemas with the required columns; reads no rows."""
    out = []
    for table, column, expected in required:
        fields = {f.name: f.dataType.simpleString() for f in inputs[table].schema.fields}
        found = fields.get(column)
        ok = found is not None and (found == expected or found in ACCEPTED_ALTERNATIVES.get((table, column), ()))
        out.append((table, column, expected, found, ok))
    return out


def check_input_schema(spark: SparkSession, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """One row per required column: ``table_name, column_name, expected_type, found_type, ok``."""
    return spark.createDataFrame(schema_check_rows(inputs), SCHEMA_CHECK_SCHEMA)


class InputSchemaError(ValueError):
    pass


def require_input_schema(inputs: Mapping[str, DataFrame]) -> None:
    """Stop before any row is read when a required column is missing or of the wrong type."""
    bad = [r for r in schema_check_rows(inputs) if not r[4]]
    if bad:
        detail = ", ".join(f"{t}.{c}: expected {e}, found {f}" for t, c, e, f, _ in bad)
        raise InputSchemaError(f"input schema check failed: {detail}")
