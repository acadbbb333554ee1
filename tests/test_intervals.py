"""Counts of intervals in force against comparing every point with every interval."""

from __future__ import annotations

from conftest import assert_same_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ridgeline.operators.intervals import with_count_in_force

group = st.sampled_from([None, 1, 2])
place = st.integers(0, 6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(group, place, st.none() | place), max_size=12), st.sets(st.tuples(group, place), max_size=10))
def test_counts_are_those_of_all_comparisons(spark, intervals, points):
    intervals = [(g, a, b) for g, a, b in intervals if b is None or a <= b]
    found = with_count_in_force(
        spark.createDataFrame([(*p, "x") for p in points], "g int, at int, own string"), spark.createDataFrame(intervals, "g int, a int, b int"),
        "g", "at", F.col("a"), F.col("b"), "n")
    want = [(at, g, "x", sum(o == g and a <= at and (b is None or at < b) for o, a, b in intervals)) for g, at in points]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
