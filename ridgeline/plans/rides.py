"""The taxi-ride layers: raw (bronze), refined (silver) and current state.

* bronze: the landed folder value, the 18 ride fields, then the load's
  ``_processing_date``, ``_processing_ts`` and ``_file_name``;
* silver: the same 19 columns, ``is_short_ride``, the bronze load time kept as
  ``_row_processing_ts`` and silver's own clock. One row out per row in,
  nothing filtered, so silver is a pure projection and needs no shuffle;
* current state: the latest ride per (drop-off zone, pick-up zone, vendor),
  ordered by pick-up time and then by load time, so a corrected ride loaded
  later replaces the earlier load of the same pick-up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.audit import carry_forward, processing_date, processing_ts
from ridgeline.functions.rides import (
    CURRENT_STATE_KEYS,
    PARTITION_COLUMN,
    RIDE_COLUMNS,
    RIDE_SCHEMA,
    SILVER_AUDIT_COLUMNS,
    flag_short_ride,
)
from ridgeline.operators.changes import ChangeSpec, apply_changes
from ridgeline.streaming.feeds import Feed

BRONZE_COLUMNS = [PARTITION_COLUMN, *RIDE_COLUMNS, "_processing_date", "_processing_ts", "_file_name"]
SILVER_COLUMNS = [PARTITION_COLUMN, *RIDE_COLUMNS, "is_short_ride", *SILVER_AUDIT_COLUMNS]


def ride_feed(path: str, allow_overwrites: bool = True) -> Feed:
    """Landed ride files as a feed, with the declared schema and bronze's columns."""
    return Feed(path, PARTITION_COLUMN, BRONZE_COLUMNS, schema=RIDE_SCHEMA.toDDL(), allow_overwrites=allow_overwrites)


def silver_rides(bronze: DataFrame, clock: dt.datetime | Column | None = None) -> DataFrame:
    """Silver rows: ride fields unchanged, the short-ride flag, and re-stamped audit columns."""
    return bronze.select(
        PARTITION_COLUMN,
        *RIDE_COLUMNS,
        flag_short_ride("trip_distance"),
        carry_forward("_processing_ts", "_row_processing_ts"),
        processing_date(clock),
        processing_ts(clock),
    )


def current_state_spec(**options) -> ChangeSpec:
    """Latest ride per route and vendor, by pick-up time, then by load time.

    A NULL pick-up sorts lowest. History options that leave out the audit
    columns are accepted with type 1 and have no effect.
    """
    return ChangeSpec(
        keys=CURRENT_STATE_KEYS,
        sequence_by=F.struct(F.col("tpep_pickup_datetime"), F.col("_row_processing_ts")),
        stored_as_scd_type=options.pop("stored_as_scd_type", 1),
        track_history_except_column_list=options.pop(
            "track_history_except_column_list", ["_row_processing_ts", "_processing_ts", "_processing_date"]
        ),
        **options,
    )


def current_state(silver: DataFrame) -> DataFrame:
    """The current-state table from silver rows, in batch."""
    return apply_changes(silver, current_state_spec())
