"""Calendar dates of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utc_date(df: DataFrame, name: str) -> Column:
    """UTC calendar date of timestamp column ``name`` of ``df``.

    An instant (``timestamp``) is turned into days since the epoch, so the session's
    time zone cannot move it to a neighbouring day; a wall-clock ``timestamp_ntz`` is
    already a local date and time and is truncated as it is.
    """
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.to_date(F.col(name))
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(name)) / 86400).cast("int"))
