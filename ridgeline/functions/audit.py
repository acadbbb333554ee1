"""Audit columns stamped by each pipeline layer.

``_processing_ts`` is when a layer handled a row and ``_processing_date`` the
same instant as ``yyyy-MM-dd`` text in UTC. ``_file_name`` is the last segment
of the source path, percent-encoded the way Spark reports file names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def clock_column(clock: dt.datetime | Column | None = None) -> Column:
    """The layer's clock: a fixed instant when given, else the query's current time."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=dt.timezone.utc)
    return F.lit(clock).cast("timestamp")


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def processing_ts(clock: dt.datetime | Column | None = None) -> Column:
    """``_processing_ts``: when this layer handled the row."""
    return clock_column(clock).alias("_processing_ts")


def processing_date(clock: dt.datetime | Column | None = None) -> Column:
    """``_processing_date``: the layer's clock as UTC ``yyyy-MM-dd`` text."""
    return utc_date_text(clock_column(clock)).alias("_processing_date")


def file_name_from_path(path: Column) -> Column:
    """``_file_name`` from a plain path: last segment, with spaces written ``%20``."""
    return F.regexp_replace(F.substring_index(path, "/", -1), " ", "%20").alias("_file_name")


def carry_forward(column: str = "_processing_ts", alias: str = "_row_processing_ts") -> Column:
    """Keep the upstream layer's stamp under a new name before re-stamping."""
    return F.col(column).alias(alias)
