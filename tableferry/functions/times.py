"""Exact arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the epoch as a bigint, preserving sort order."""
    return (seconds_between(F.expr(_EPOCH_SQL), timestamp) * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_SQL))


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + (timestamp - midnight).cast("interval hour")
