"""Date and time helpers for epoch milliseconds. Integer arithmetic keeps them independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to(time_sql: str, width: int) -> Column:
    """Round the SQL expression ``time_sql`` down to a multiple of ``width``."""
    return F.expr(f"({time_sql}) - pmod({time_sql}, {width})")


def bar_end(time_sql: str, width: int | str) -> Column:
    """Return the end of the right-closed bar containing ``time_sql``.

    Labelling bars by their end time prevents look-ahead bias in as-of joins.
    """
    return F.expr(f"({time_sql}) + pmod(-({time_sql}), {width})")


def utc_day(time_sql: str, offset_ms: int = 0) -> Column:
    """Return the date of ``time_sql``, with days starting ``offset_ms`` after midnight UTC."""
    shifted_sql = f"{time_sql} - {offset_ms}"
    return F.expr(
        f"date_from_unix_date(try_cast(({shifted_sql} - pmod({shifted_sql}, {DAY_MS})) div {DAY_MS} AS INT))"
    )


def day_start_ms(day: dt.date) -> int:
    """Return the start of ``day`` (midnight UTC) in epoch milliseconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def within_day(time_sql: str, day: dt.date) -> Column:
    """Check whether ``time_sql`` falls on ``day``, using a range predicate that allows pruning on Parquet statistics."""
    start_ms = day_start_ms(day)
    return F.expr(f"{time_sql} >= {start_ms} AND {time_sql} < {start_ms + DAY_MS}")
