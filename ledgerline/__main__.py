"""Command line for the enrichment job.

    spark-submit --py-files ledgerline.zip ledgerline/__main__.py \\
        --transactions s3a://bucket/landing/transaction_log \\
        --customers s3a://bucket/landing/customers \\
        --target s3a://bucket/warehouse/processed_transactions \\
        --batch-date 2025-01-01

The batch date is validated before the session reads anything; the counters
of the run are printed as one JSON line.
"""

from __future__ import annotations

import argparse
import json
import sys

from ledgerline.config import DEFAULT_BATCH_DATE
from ledgerline.functions.dates import parse_batch_date


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ledgerline", description="Load enriched transactions for one batch date.")
    p.add_argument("--transactions", required=True, help="location of the transaction feed (Parquet)")
    p.add_argument("--customers", required=True, help="location of the customer dimension (Parquet)")
    p.add_argument("--target", required=True, help="location of the processed_transactions table")
    p.add_argument("--batch-date", default=DEFAULT_BATCH_DATE, help="first day to load, YYYY-MM-DD (UTC)")
    p.add_argument("--mode", default="overwrite", help="save mode: overwrite (default) or append")
    p.add_argument("--skew", default="auto", choices=["auto", "detect", "aqe"], help="customer join planning")
    p.add_argument("--spread-partitions", type=int, default=None, help="redistribute rows by salt into N partitions")
    p.add_argument("--output-partitions", type=int, default=None, help="cap the number of writers at N (no shuffle)")
    args = p.parse_args(argv)
    try:
        parse_batch_date(args.batch_date)
    except ValueError as exc:
        p.error(str(exc))
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    from pyspark.sql import SparkSession

    from ledgerline.plans.batch import run_batch
    from ledgerline.sources.tables import scan_parquet

    spark = SparkSession.builder.appName("ledgerline-run-batch").getOrCreate()
    report = run_batch(
        spark,
        scan_parquet(spark, args.transactions),
        scan_parquet(spark, args.customers),
        args.target,
        args.batch_date,
        mode=args.mode,
        skew=args.skew,
        spread_partitions=args.spread_partitions,
        output_partitions=args.output_partitions,
    )
    print(
        json.dumps(
            {
                "batch_date": report.batch_date.isoformat(),
                "invalid_records": report.invalid_records,
                "processed_records": report.processed_records,
                "total_records": report.total_records,
                "target": report.target,
                "processing_timestamp": report.processing_timestamp.isoformat(),
            }
        )
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
