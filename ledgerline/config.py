"""Names and fixed values of the enrichment job."""

from __future__ import annotations

# Columns of the transaction feed as landed from the source system.
TRANSACTION_COLUMNS = ("txn_id", "customer_id", "transaction_date", "amount", "ingested_at")

# Columns of the customer dimension.
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "active", "updated_at")

# The job's seven output columns, in their fixed order.
OUTPUT_COLUMNS = (
    "customer_id",
    "customer_name",
    "transaction_date",
    "amount",
    "customer_category",
    "processing_timestamp",
    "status",
)

# Customer tier mapping of the job: exact, case-sensitive customer id -> tier.
CUSTOMER_TIERS = {"C001": "Gold", "C002": "Silver", "C003": "Bronze"}
# Tier of every id not in the mapping, null included.
DEFAULT_CATEGORY = "Unknown"

# Status written on every output row.
STATUS_PROCESSED = "PROCESSED"

# Default batch start: the day at 00:00:00 UTC, inclusive.
DEFAULT_BATCH_DATE = "2025-01-01"

# Number of salt buckets the job uses to spread a hot key.
SALT_BUCKETS = 10

# Partition count for the salted redistribution, and the cap on writers.
SALTED_PARTITIONS = 16
OUTPUT_PARTITIONS = 4

# Name of the loaded table.
PROCESSED_TABLE = "processed_transactions"
