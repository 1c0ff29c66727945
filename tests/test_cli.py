"""The command line validates its batch date before a session starts, and runs the job."""

import json
import os
import subprocess
import sys
import tempfile

import pytest

from ledgerline.__main__ import parse_args

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_rejects_malformed_batch_date():
    with pytest.raises(SystemExit):
        parse_args(["--transactions", "t", "--customers", "c", "--target", "x", "--batch-date", "2025-02-30"])


def test_runs_the_job(data_root):
    tables = os.path.join(data_root, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="ledgerline-cli-"), "processed_transactions")
    out = subprocess.run(
        [
            sys.executable, "-m", "ledgerline",
            "--transactions", os.path.join(tables, "transaction_log.parquet"),
            "--customers", os.path.join(tables, "customers.parquet"),
            "--target", target,
            "--batch-date", "2025-01-01",
            "--spread-partitions", "16",
            "--output-partitions", "4",
        ],
        cwd=ROOT, capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    report = json.loads(out.stdout.strip().splitlines()[-1])
    assert report["invalid_records"] == 0
    assert report["total_records"] == report["processed_records"] > 0
    files = [f for f in os.listdir(target) if f.endswith(".parquet")]
    assert 0 < len(files) <= 4
