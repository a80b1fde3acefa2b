"""Epoch-millisecond time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000


def floor_div(x: Column, n: int) -> Column:
    """Integer ``floor(x / n)`` for a bigint column, exact for negatives too."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("bigint")


def floor_to(x: Column, n: int) -> Column:
    """``floor(x / n) * n`` as bigint."""
    return (x - F.pmod(x, F.lit(n))).cast("bigint")


def epoch_second(ts_ms: Column) -> Column:
    """Epoch second holding a millisecond time (truncated toward minus infinity)."""
    return floor_div(ts_ms, MS_PER_SECOND)


def ms_to_ts(ms: Column) -> Column:
    """Exact timestamp from epoch milliseconds."""
    return F.timestamp_millis(ms)


def utc_hour(ms: Column) -> Column:
    """The UTC hour holding an epoch-ms time, as a timestamp."""
    return F.timestamp_millis(floor_to(ms, MS_PER_HOUR))


def utc_trunc_ts(ts: Column, unit_ms: int) -> Column:
    """Truncate a timestamp to a whole number of ``unit_ms`` since the epoch (UTC)."""
    return F.timestamp_millis(floor_to(F.unix_millis(ts), unit_ms))


def local_date(spark: SparkSession, ts: Column, tz: str) -> Column:
    """Calendar date of an instant in time zone ``tz``, following its offset changes."""
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    wall = F.convert_timezone(F.lit(session_tz), F.lit(tz), ts.cast("timestamp_ntz"))
    return F.to_date(wall)


def now_ms() -> Column:
    """Output time of a query in epoch ms (fixed per query or micro-batch)."""
    return F.unix_millis(F.current_timestamp())
