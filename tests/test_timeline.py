"""Refund matching, sessions and runs under way, against plain loops over made-up rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from ledgerline.operators import runlog, timeline

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
SCHEMA = "txn_id long, customer_id string, transaction_date timestamp, amount double"


def _plain(t):
    """A collected timestamp, or one of the test's, as UTC without a zone."""
    return t.astimezone(timezone.utc).replace(tzinfo=None) if t is not None else None


@pytest.fixture(params=[1, 13], ids=["one block", "many blocks"])
def blocks(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _busy_feed(seed):
    """One customer with most rows, few different amounts, many rows at one instant."""
    draw = random.Random(seed)
    rows = []
    for k in range(900):
        at = START + timedelta(minutes=draw.choice([0, 0, draw.randrange(20_000)]), microseconds=draw.randrange(3))
        rows.append((k, draw.choice(["C001"] * 6 + ["C002", "c001"]), at, draw.choice([5.0, 5.0, -5.0, -5.0, 7.25, -7.25, 0.0, -1.0])))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_refunds_take_the_latest_free_purchase(spark, blocks, seed):
    rows = _busy_feed(seed)
    free, expected = defaultdict(list), set()
    for txn, customer, at, amount in sorted(rows, key=lambda r: (r[2], r[0])):
        if amount > 0:
            free[customer, amount].append((txn, _plain(at)))
        elif amount < 0:
            taken = free[customer, -amount].pop() if free[customer, -amount] else (None, None)
            expected.add((txn, customer, _plain(at), amount, *taken))
    found = timeline.match_refunds(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(expected)
    assert {(r[0], r[1], _plain(r[2]), r[3], r[4], _plain(r[5])) for r in found} == expected
    taken = [r.purchase_txn_id for r in found if r.purchase_txn_id is not None]
    assert len(taken) == len(set(taken)) > 50


@pytest.mark.parametrize("pause_minutes", [1, 30, 100_000])
def test_sessions_go_on_across_blocks(spark, blocks, pause_minutes):
    rows = _busy_feed(3) + [(-1, "C009", START, float("nan")), (-2, "C009", START + timedelta(minutes=pause_minutes), None)]
    sessions, last = {}, {}
    for txn, customer, at, amount in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if customer not in last or at - last[customer][1] >= timedelta(minutes=pause_minutes):
            last[customer] = [at, at, 0, 0.0]
            sessions[customer, _plain(at)] = last[customer]
        last[customer][1] = at
        last[customer][2] += 1
        last[customer][3] += amount if amount and amount > 0 else 0.0
    found = timeline.customer_sessions(spark.createDataFrame(rows, SCHEMA), pause_minutes * 60).collect()
    assert len(found) == len(sessions)
    for r in found:
        _, end, count, total = sessions[r.customer_id, _plain(r.session_start)]
        assert (_plain(r.session_end), r.txn_count) == (_plain(end), count)
        assert r.purchase_total == pytest.approx(total)


@pytest.mark.parametrize("hot_keys", [None, {int(START.timestamp()) // 3600: 3}], ids=["plain", "salted"])
def test_runs_across_bins_appear_once(spark, hot_keys):
    minutes = lambda m: START + timedelta(minutes=m)
    runs = [
        (1, "short", minutes(10), minutes(20)), (2, "long", minutes(30), minutes(400)), (2, "long", minutes(30), minutes(400)),
        (3, "open", minutes(0), None), (4, "no time", minutes(15), minutes(15)), (5, "whole hour", minutes(60), minutes(120)),
    ]
    landed = [(k, minutes(m)) for k, m in enumerate([0, 10, 15, 15, 20, 59, 60, 119, 120, 399, 400, 1000])]
    expected = sorted((t, r) for t, at in landed for r, _, a, b in set(runs) if b and a <= at < b)
    found = runlog.runs_during_arrival(
        runlog.arrivals_by_bin(spark.createDataFrame(landed, "txn_id long, ingested_at timestamp")),
        runlog.finished_runs_by_bin(spark.createDataFrame(runs, "run_id long, job_name string, started_at timestamp, ended_at timestamp")),
        hot_keys,
    )
    assert sorted((r.txn_id, r.run_id) for r in found.collect()) == expected


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert timeline.match_refunds(none).collect() == []
    assert timeline.customer_sessions(none).collect() == []
