"""Batch-date parsing and UTC calendar helpers.

All day and month boundaries are UTC, whatever the session time zone: the
helpers work on epoch microseconds, so a cluster running in another zone
groups the same rows into the same days.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A batch date: YYYY-MM-DD, optionally followed by T or one space and HH:MM:SS.
BATCH_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_BATCH_DATE_RE = re.compile(BATCH_DATE_PATTERN)

_MICROS_PER_DAY = 86_400_000_000


def parse_batch_date(value: str | date | datetime) -> datetime:
    """Return the UTC instant a batch date names, or raise ``ValueError``.

    Accepts a ``date`` (midnight UTC), a ``datetime`` (naive means UTC) or a
    string that is exactly ``YYYY-MM-DD`` or ``YYYY-MM-DD[T| ]HH:MM:SS`` with a
    real calendar date and time.  Nothing is trimmed, so the check runs on the
    driver before any plan is built or any row is read.
    """
    if isinstance(value, datetime):
        return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    if not isinstance(value, str) or not _BATCH_DATE_RE.match(value):
        raise ValueError(f"malformed batch_date {value!r}: expected YYYY-MM-DD")
    try:
        if len(value) == 10:
            parsed = datetime.strptime(value, "%Y-%m-%d")
        else:
            parsed = datetime.strptime(value[:10] + " " + value[11:], "%Y-%m-%d %H:%M:%S")
    except ValueError as exc:
        raise ValueError(f"malformed batch_date {value!r}: {exc}") from None
    return parsed.replace(tzinfo=timezone.utc)


def utc_instant(value: str | date | datetime) -> Column:
    """A TIMESTAMP literal for a batch date or instant, independent of the session zone."""
    return F.lit(parse_batch_date(value))


def _without_zone(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() == "timestamp_ntz"


def not_before(df: DataFrame, column: str, value: str | date | datetime) -> Column:
    """Whether a timestamp of ``df`` is ``value`` or later; one without a zone is read as UTC.

    The literal has the column's own type, so the comparison reaches the scan.
    """
    if _without_zone(df, column):
        return F.col(column) >= F.lit(parse_batch_date(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.col(column) >= utc_instant(value)


def as_instants(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a timestamp without a zone turned into the instant it names in UTC."""
    if not _without_zone(df, column):
        return df
    return df.withColumn(column, F.concat(F.col(column).cast("string"), F.lit("+00:00")).cast("timestamp"))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp (with or without time zone, read as UTC)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col.cast("timestamp"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp; null stays null."""
    micros = epoch_micros(ts)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def batch_start(text: str | Column) -> Column:
    """UTC instant named by a batch-date string, or null when it is not valid.

    Valid means exactly ``YYYY-MM-DD`` or that followed by ``T`` or one space
    and ``HH:MM:SS``, with a real date and time; nothing is trimmed.  The
    string is parsed with an explicit ``+00:00`` offset so the session time
    zone plays no part.
    """
    s = F.col(text) if isinstance(text, str) else text
    # The pattern's end also matches before a final line break, hence the length.
    shaped = s.rlike(BATCH_DATE_PATTERN) & F.length(s).isin(10, 19)
    full = F.when(F.length(s) == 10, F.concat(s, F.lit(" 00:00:00"))).otherwise(
        F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8))
    )
    parsed = F.try_to_timestamp(F.concat(full, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(shaped, parsed)
