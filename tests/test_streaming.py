"""Triggered streams: restarts neither lose nor repeat rows, retried batches count once."""

from conftest import assert_same_rows

from ridgeline.jobs import rides
from ridgeline.plans.rides import silver_rides
from ridgeline.streaming.rides import QualityGate


def test_silver_stream_restart_adds_nothing(spark, sf001):
    silver = rides.silver_stream(spark, sf001)
    assert_same_rows(silver, rides.SILVER_RIDES_SQL_NO_CLOCK, sf001, drop=("_processing_ts", "_processing_date"))


def test_current_state_stream_equals_batch(spark, sf001):
    assert_same_rows(rides.current_state_stream(spark, sf001), rides.CURRENT_RIDE_SQL_NO_CLOCK, sf001,
                     drop=("_processing_ts", "_processing_date"))


def test_retried_gate_batch_counts_once(spark, sf0001, tmp_path):
    gate = QualityGate(spark, str(tmp_path / "gate"), warn=rides.STREAM_WARN, drop=rides.STREAM_DROP)
    batch = silver_rides(rides.read_trip_loads(spark, sf0001))
    gate.apply_batch(batch, 0)
    first = sorted(tuple(r) for r in gate.totals().collect())
    gate.apply_batch(batch, 0)
    assert sorted(tuple(r) for r in gate.totals().collect()) == first
    assert gate.silver().where("NOT coalesce(trip_distance >= 0, false)").count() == 0
    assert gate.silver().count() == next(r for r in first if r[0] == "valid_distance")[2]


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    rides.read_trip_loads(spark, sf0001).repartition(3).write.parquet(str(tmp_path / "trip_loads.parquet"))
    whole, parts = (rides.quality_gate_stream(spark, folder).collect() for folder in (sf0001, str(tmp_path)))
    assert sorted(whole) == sorted(parts) and sum(row.passed for row in parts)
