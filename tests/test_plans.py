"""Physical plans: projections stay shuffle-free, change application shuffles once, no Python runs."""

from ridgeline.jobs import fleet, rides
from ridgeline.plans.rides import current_state


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_is_a_projection(spark, sf0001):
    plan = plan_of(rides.silver_batch(spark, sf0001))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_current_state_shuffles_once_after_partial_aggregation(spark, sf0001):
    plan = plan_of(current_state(rides._silver(spark, sf0001)))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan


def test_type1_register_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = plan_of(fleet.register_as_of(spark, sf0001))
    assert "PushedFilters" in plan and "changed_at" in plan
    column_plan = plan_of(fleet.register_column_list(spark, sf0001))
    scan = [line for line in column_plan.splitlines() if "FileScan parquet" in line][0]
    assert "note" not in scan and "plate" not in scan
