"""Order-free comparison of result rows, with a tolerance for floating point."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame


class Rows:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def duckdb_rows(sql: str, tables_dir: str, names: Iterable[str] = ("transaction_log", "customers", "job_runs")) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()])


def spark_rows(df: DataFrame, ignore: Iterable[str] = ()) -> Rows:
    cols = [c for c in df.columns if c not in set(ignore)]
    return Rows(cols, [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()])


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def _close(x, y, rel, abs_tol) -> bool:
    numeric = (int, float)
    if isinstance(x, bool) or isinstance(y, bool):
        return x == y
    if isinstance(x, numeric) and isinstance(y, numeric) and (isinstance(x, float) or isinstance(y, float)):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    return x == y


def assert_same_rows(actual: Rows, expected: Rows, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    a = sorted(actual.rows, key=_sort_key)
    e = sorted(expected.rows, key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(actual.columns, ra, re_):
            assert _close(x, y, rel, abs_tol), (i, c, ra, re_)
