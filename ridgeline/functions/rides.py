"""The taxi-ride record and the expressions the ride layers add to it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eighteen ride fields of a landed record, in their stored order, with their types.
RIDE_FIELDS: list[tuple[str, T.DataType]] = [
    ("DOLocationID", T.IntegerType()),
    ("PULocationID", T.IntegerType()),
    ("RatecodeID", T.IntegerType()),
    ("VendorID", T.IntegerType()),
    ("congestion_surcharge", T.FloatType()),
    ("extra", T.FloatType()),
    ("fare_amount", T.FloatType()),
    ("improvement_surcharge", T.FloatType()),
    ("mta_tax", T.FloatType()),
    ("passenger_count", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("tip_amount", T.FloatType()),
    ("tolls_amount", T.FloatType()),
    ("total_amount", T.FloatType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("trip_distance", T.FloatType()),
]

RIDE_COLUMNS: list[str] = [name for name, _ in RIDE_FIELDS]

# The landing folders are named <PARTITION_COLUMN>=<yyyy-MM-dd>.
PARTITION_COLUMN = "pep_pickup_date_txt"

RIDE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RIDE_FIELDS])

# A landed ride row: the folder value first, then the ride fields.
LANDED_SCHEMA = T.StructType([T.StructField(PARTITION_COLUMN, T.StringType(), True), *RIDE_SCHEMA.fields])

BRONZE_AUDIT_COLUMNS = ["_processing_date", "_processing_ts", "_file_name"]
SILVER_AUDIT_COLUMNS = ["_row_processing_ts", "_processing_date", "_processing_ts"]

# Key and order of the current-state table: the latest ride per route and vendor.
CURRENT_STATE_KEYS = ["DOLocationID", "PULocationID", "VendorID"]


def flag_short_ride(distance: Column | str = "trip_distance") -> Column:
    """``is_short_ride``: distance below one mile; exactly 1 and NULL give false."""
    c = F.col(distance) if isinstance(distance, str) else distance
    return F.coalesce(c.try_cast("double") < F.lit(1.0), F.lit(False)).alias("is_short_ride")
