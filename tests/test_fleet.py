"""Vehicle-register jobs against their reference SQL."""

import pytest
from conftest import assert_same_rows

from ridgeline.jobs import fleet

BATCH_CASES = [
    (fleet.register_latest, fleet.LATEST_VEHICLE_SQL),
    (fleet.register_with_deletes, fleet.LIVE_VEHICLE_SQL),
    (fleet.register_with_truncates, fleet.VEHICLES_AFTER_RESET_SQL),
    (fleet.register_ignore_nulls, fleet.VEHICLES_IGNORING_NULLS_SQL),
    (fleet.register_column_list, fleet.LIVE_VEHICLE_STATUS_SQL),
    (fleet.register_except_columns, fleet.LIVE_VEHICLE_WITHOUT_NOTE_SQL),
    (fleet.register_as_of, fleet.VEHICLES_AS_OF_SQL),
    (fleet.history, fleet.VEHICLE_HISTORY_SQL),
    (fleet.history_track_status, fleet.VEHICLE_STATUS_HISTORY_SQL),
    (fleet.history_track_except, fleet.VEHICLE_HISTORY_BUT_PLATE_NOTE_SQL),
    (fleet.declared_register, fleet.DECLARED_REGISTER_SQL),
]


@pytest.mark.parametrize("job,sql", BATCH_CASES, ids=[c[0].__name__ for c in BATCH_CASES])
def test_batch_jobs_match_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0


INCREMENTAL_CASES = [
    (fleet.register_incremental, fleet.LATEST_VEHICLE_SQL),
    (fleet.register_full, fleet.VEHICLES_FULL_FEED_SQL),
    (fleet.history_incremental, fleet.VEHICLE_HISTORY_SQL),
    (fleet.history_full, fleet.VEHICLE_HISTORY_IGNORING_NULLS_SQL),
]


@pytest.mark.parametrize("job,sql", INCREMENTAL_CASES, ids=[c[0].__name__ for c in INCREMENTAL_CASES])
def test_incremental_jobs_match_sql(spark, sf0001, job, sql):
    assert assert_same_rows(job(spark, sf0001), sql, sf0001) > 0


def test_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same_rows(fleet.register_with_deletes(spark, odd), fleet.LIVE_VEHICLE_SQL, odd)
    assert_same_rows(fleet.history(spark, odd), fleet.VEHICLE_HISTORY_SQL, odd)


def test_history_refuses_unknown_tracked_column(spark, sf0001):
    from ridgeline.operators.changes import ChangeSpec, apply_changes

    changes = fleet.upserts_and_deletes(fleet.read_fleet_changes(spark, sf0001))
    with pytest.raises(ValueError):
        apply_changes(changes, ChangeSpec(keys=["vehicle_id"], sequence_by="changed_at",
                                          stored_as_scd_type=2, track_history_except_column_list=["nope"]))
