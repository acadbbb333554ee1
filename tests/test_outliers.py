"""Rides with unusual fares against plain SQL."""

import pytest
from conftest import assert_same_rows

from ridgeline.jobs import rides
from ridgeline.operators.outliers import outliers


def test_fare_outliers_match_sql(spark, sf001, data_root):
    assert assert_same_rows(rides.fare_outliers(spark, sf001), rides.FARE_OUTLIERS_SQL, sf001) > 0
    assert_same_rows(rides.fare_outliers(spark, f"{data_root}/odd"), rides.FARE_OUTLIERS_SQL, f"{data_root}/odd")


def test_limits_themselves_and_values_that_are_no_numbers_are_not_far_off(spark):
    def far_off(highest):
        # Quartiles 2 and 4, so the limits are -1 and 7.
        values = [-1.0, 2.0, 2.0, 3.0, 3.0, 4.0, 4.0, highest, None, float("nan"), float("inf")]
        rows = spark.createDataFrame([(None, value) for value in values] + [("other", 100.0)], "kind string, value double")
        return [tuple(row) for row in outliers(rows, ["kind"], "value").collect()]

    assert far_off(7.0) == []
    assert far_off(7.5) == [(None, 7.5, -1.0, 7.0)]


@pytest.mark.parametrize("busy_groups", [1, 3, 100_000])
def test_rows_are_judged_alike_however_busy_their_group_is(spark, monkeypatch, busy_groups):
    monkeypatch.setattr("ridgeline.operators.outliers.BUSY_GROUPS", busy_groups)
    usual = [(1, None, value) for value in (2.0, 2.0, 3.0, 3.0, 4.0, 4.0)] * 5 + [(None, "b", 1.0)] * 4 + [(None, None, 5.0)]
    odd = [(1, None, 7.5), (1, None, 7.5), (1, None, -1.5), (None, "b", 1.5)]
    rows = spark.createDataFrame([*usual, *odd, (1, None, None), (None, "b", float("nan"))], "place int, kind string, value double")
    assert sorted(tuple(row)[:3] for row in outliers(rows, ["place", "kind"], "value").collect() if row.place) == sorted(odd[:3])
    assert [tuple(row) for row in outliers(rows, ["place", "kind"], "value").where("place IS NULL").collect()] == [(None, "b", 1.5, 1.0, 1.0)]
    assert outliers(rows.where("value IS NULL"), ["place", "kind"], "value").count() == 0


def test_usual_rows_of_busy_groups_are_dropped_before_the_shuffle(spark):
    rows = spark.range(10_000).selectExpr("id % 7 AS kind", "CAST(id % 50 AS DOUBLE) AS value")
    plan = outliers(rows, ["kind"], "value")._jdf.queryExecution().executedPlan().toString()
    rows_side = plan[: plan.index("LeftAnti")]
    assert "BroadcastHashJoin" in rows_side.splitlines()[-1]
