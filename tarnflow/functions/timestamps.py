"""Timestamp helpers that are safe under any session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, hour, lit, make_dt_interval
from pyspark.sql.types import DataType, TimestampType


def hour_start(timestamp_ntz: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which is affected by the session time zone's DST transitions."""
    midnight = timestamp_ntz.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp_ntz))


def format_timestamp(timestamp: Column, timestamp_type: DataType) -> Column:
    """Format a timestamp as a string that casts back losslessly."""
    if isinstance(timestamp_type, TimestampType):
        return date_format(timestamp, "yyyy-MM-dd HH:mm:ss.SSSSSSxxxxx")
    return timestamp.cast("string")
