"""Arithmetic on timezone-naive timestamps, which are treated as UTC regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, make_ym_interval

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. None becomes null, so comparisons with it are never true."""
    return lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def timestamp_before(timestamp: datetime | None, interval: timedelta) -> Column:
    """Return ``timestamp - interval`` as a constant expression that allows predicate pushdown."""
    return timestamp_literal(timestamp) - lit(interval)


def months_before(timestamp: Column, months: Column | int) -> Column:
    """Subtract calendar months, preserving the time of day and clamping the day to the end of the month."""
    return timestamp - make_ym_interval(lit(0), lit(months))


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return expr(f"CAST({timestamp_col} - {_EPOCH} AS bigint)")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(
        f"CAST(CAST({timestamp_col} - {_EPOCH} AS decimal(18, 6)) * 1000000 AS bigint)"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr("INTERVAL 1 SECOND") * seconds


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def get_max_timestamp(df: DataFrame, timestamp_col: Column | str) -> datetime | None:
    """Return the latest timestamp in ``df``. Jobs use it as their default 'now' to make runs reproducible."""
    return df.agg(F.max(timestamp_col)).first()[0]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def format_path_timestamp(timestamp: datetime | None) -> str:
    """Format a timestamp for safe use in a directory name."""
    return timestamp.strftime("%Y%m%dT%H%M%S%f") if timestamp else "never"
