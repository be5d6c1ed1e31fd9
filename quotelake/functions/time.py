"""Time column expressions that do not depend on the session time zone.

All stored times are ``timestamp_ntz`` in UTC wall clock.  Epoch arithmetic is
done against the NTZ epoch literal with ``timestampadd``/``timestampdiff``, so
results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_ts(c) -> Column:
    """Epoch seconds (integral) to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(c), F.expr(EPOCH_SQL))


def epoch_millis_to_ts(c) -> Column:
    """Epoch milliseconds (integral) to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", _col(c), F.expr(EPOCH_SQL))


def ts_to_epoch_seconds(c) -> Column:
    """Whole epoch seconds of a ``timestamp_ntz`` (fractions dropped)."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH_SQL), _col(c))


def hours_between(start, end) -> Column:
    """(end - start) in hours, as a double with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)


def ingest_hour_ts(year="year", month="month", day="day", hour="hour") -> Column:
    """Start of an ingest-hour partition as a ``timestamp_ntz``."""
    return F.make_timestamp_ntz(_col(year), _col(month), _col(day), _col(hour),
                                F.lit(0), F.lit(0))


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a naive datetime or ISO text."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def as_naive_utc(value: dt.datetime | str) -> dt.datetime:
    """Normalise an ``as_of`` argument to a naive UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def wat_label(c) -> Column:
    """'yyyy-MM-dd hh:mm AM WAT': 12-hour clock, minutes truncated."""
    c = _col(c)
    hour = F.pmod(F.hour(c) + 11, F.lit(12)) + 1
    return F.concat(c.cast("date").cast("string"), F.format_string(" %02d:%02d ", hour, F.minute(c)),
                    F.when(F.hour(c) < 12, F.lit("AM")).otherwise(F.lit("PM")), F.lit(" WAT"))
