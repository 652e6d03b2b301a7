"""Expressions for ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlweave.functions.pairs import sortable_pair


def timestamp(dt: datetime) -> Column:
    """Return the wall-clock time of ``dt`` as a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{dt.replace(tzinfo=None).isoformat(' ')}'")


def event_version(time_col: str, event_id_col: str) -> Column:
    """Return a numeric version that orders events by (``time_col``, ``event_id_col``)."""
    return F.expr(sortable_pair(f"{epoch_seconds(time_col)} * 1000000", event_id_col))


def hour_start(time_col: str) -> Column:
    """Truncate ``time_col`` to the hour."""
    return F.expr(
        f"make_timestamp_ntz(year({time_col}), month({time_col}), day({time_col}), hour({time_col}), 0, 0)"
    )


def interval(duration: timedelta) -> str:
    """Format ``duration`` as a SQL interval literal."""
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def epoch_seconds(time_col: str) -> str:
    """Build SQL that converts ``time_col`` to exact decimal seconds since the Unix epoch."""
    return f"CAST({time_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
