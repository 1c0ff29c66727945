"""Readers for the job's inputs.

Inputs are stored one table per Parquet location.  Readers only declare the
scan; filters and column selections applied later reach the Parquet reader
through Catalyst (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRANSACTION_SCHEMA = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("customer_id", StringType()),
        StructField("transaction_date", TimestampType()),
        StructField("amount", DoubleType()),
        StructField("ingested_at", TimestampType()),
    ]
)

CUSTOMER_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("active", BooleanType()),
        StructField("updated_at", TimestampType()),
    ]
)

JOB_RUN_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("job_name", StringType()),
        StructField("batch_date", StringType()),
        StructField("write_mode", StringType()),
        StructField("status", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Read Parquet by location with the stored schema.

    The URI scheme picks the filesystem (``file:``, ``hdfs:``, ``s3a:``,
    ``gs:``, ``abfss:``), given the matching connector on the classpath.
    """
    return spark.read.parquet(uri)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of a tables folder."""
    return scan_parquet(spark, table_path(tables_dir, name))


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transaction_log")


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers")


def read_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_runs")
