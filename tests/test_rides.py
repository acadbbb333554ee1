"""Silver refinement, the short-ride flag and the current-state table."""

import datetime as dt

from conftest import assert_same_rows
from pyspark.sql import functions as F

from ridgeline.functions.rides import LANDED_SCHEMA, flag_short_ride
from ridgeline.jobs import rides
from ridgeline.plans.rides import SILVER_COLUMNS, silver_rides


def test_short_ride_flag_edges(spark):
    df = spark.createDataFrame([(0.99,), (1.0,), (0.0,), (-0.5,), (None,)], "d float")
    assert [r[0] for r in df.select(flag_short_ride("d")).collect()] == [True, False, True, True, False]


def test_sample_ride_through_silver(spark):
    # The sample ride ends before it starts and must still come through unchanged.
    values = ("2024-01-08", 236, 132, 2, 2, 2.5, 0.0, 52.0, 0.3, 0.5, 1, 1, "N", 9.0, 6.12, 70.42,
              dt.datetime(2019, 12, 19, 15, 30), dt.datetime(2019, 12, 19, 15, 55), 19.32)
    loaded = dt.datetime(2024, 1, 8, 10, 0)
    bronze = spark.createDataFrame([values], LANDED_SCHEMA).withColumn("_processing_ts", F.lit(loaded))
    clock = dt.datetime(2024, 1, 9, 1, 2, 3, tzinfo=dt.timezone.utc)
    row = silver_rides(bronze, clock).collect()[0]
    assert list(row.asDict()) == SILVER_COLUMNS
    assert row.is_short_ride is False
    assert row._row_processing_ts == loaded
    assert row._processing_date == "2024-01-09"
    assert row.trip_distance == bronze.collect()[0].trip_distance


def test_silver_batch_matches_sql(spark, sf001):
    assert_same_rows(rides.silver_batch(spark, sf001), rides.SILVER_RIDES_SQL_NO_CLOCK, sf001,
                     drop=("_processing_ts", "_processing_date"))


def test_current_state_matches_sql(spark, sf001):
    n = assert_same_rows(rides.current_state_table(spark, sf001), rides.CURRENT_RIDE_SQL_NO_CLOCK, sf001,
                         drop=("_processing_ts", "_processing_date"))
    assert n > 0


def test_clustered_current_state_sorted_files(spark, sf0001):
    df = rides.current_state_clustered(spark, sf0001)
    files = df.select(F.input_file_name().alias("f"), "DOLocationID").groupBy("f").agg(
        F.min("DOLocationID").alias("lo"), F.max("DOLocationID").alias("hi")).orderBy("lo").collect()
    for a, b in zip(files, files[1:]):
        assert a.hi <= b.lo


def test_partitioned_silver_prunes(spark, sf0001):
    df = rides.silver_partitioned(spark, sf0001)
    one = df.where(F.col("pep_pickup_date_txt") == "2025-01-15")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2025-01-15" in plan
    assert dict(df.dtypes)["pep_pickup_date_txt"] == "string"


def test_quality_gate_counts_and_drop(spark, sf001):
    assert_same_rows(rides.quality_gate_stream(spark, sf001), rides.QUALITY_GATE_SQL, sf001)


def test_expectations(spark, sf001):
    assert_same_rows(rides.silver_expectation_report(spark, sf001), rides.SILVER_EXPECTATION_REPORT_SQL, sf001)
    dropped = rides.silver_drop_failing(spark, sf001)
    assert dropped.where("trip_distance IS NULL OR NOT coalesce(passenger_count > 0, false)").count() == 0


def test_export_roundtrip_exact(spark, sf0001):
    assert_same_rows(rides.export_roundtrip(spark, sf0001), rides.EXPORT_ROUNDTRIP_SQL, sf0001)


def test_end_to_end_check_is_clean(spark, sf0001):
    assert rides.end_to_end_check(spark, sf0001).count() == 0


def test_monitoring_jobs_match_sql(spark, sf001, data_root):
    for data in (sf001, f"{data_root}/odd"):
        assert assert_same_rows(rides.late_landings(spark, data), rides.LATE_LANDINGS_SQL, data) > 0
        assert assert_same_rows(rides.corrections(spark, data), rides.CORRECTIONS_SQL, data) > 0


def test_exported_files_are_compressed(spark, sf0001):
    files = rides.export_roundtrip(spark, sf0001).inputFiles()
    assert files and all(name.endswith(".json.gz") for name in files)
