"""Change application: hand-made edge cases, brute-force replays and order independence."""

from __future__ import annotations

import random
import uuid

import pytest
from conftest import assert_same_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridgeline.jobs import fleet
from ridgeline.operators.changes import KEY, RANGE, WHOLE, ChangeSpec, apply_changes, cut_into_ranges, dedupe_instants, prepare, resolve

SCHEMA = "id int, seq int, a string, b string, op string"
DELETES = "op = 'DELETE'"
TRUNCATES = "op = 'TRUNCATE'"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def current(df, **options):
    spec = ChangeSpec(keys=["id"], sequence_by="seq", except_column_list=["op"], **options)
    return sorted((tuple(r) for r in apply_changes(df, spec).collect()), key=repr)


def test_delete_after_and_at_same_sequence(spark):
    assert current(rows(spark, [(1, 1, "A", None, "UPSERT"), (1, 3, None, None, "DELETE"),
                                (1, 2, "B", None, "UPSERT")]), apply_as_deletes=DELETES) == []
    assert current(rows(spark, [(1, 1, "A", None, "UPSERT"), (1, 1, None, None, "DELETE")]),
                   apply_as_deletes=DELETES) == []


def test_truncate_clears_up_to_its_sequence(spark):
    data = [(1, 1, "A", None, "UPSERT"), (None, 5, None, None, "TRUNCATE"), (1, 4, "B", None, "UPSERT"),
            (2, 6, "C", None, "UPSERT")]
    assert current(rows(spark, data), apply_as_truncates=TRUNCATES) == [(2, 6, "C", None)]


def test_ignore_null_updates(spark):
    data = [(1, 1, "a", "x", "UPSERT"), (1, 3, None, "y", "UPSERT"), (1, 2, "b", None, "UPSERT")]
    assert current(rows(spark, data), ignore_null_updates=True) == [(1, 3, "b", "y")]
    data = [(1, 1, "a", "x", "UPSERT"), (1, 2, None, None, "DELETE"), (1, 3, None, "y", "UPSERT")]
    assert current(rows(spark, data), ignore_null_updates=True, apply_as_deletes=DELETES) == [(1, 3, None, "y")]


def test_null_keys_match_each_other(spark):
    data = [(None, 1, "a", None, "UPSERT"), (None, 2, "b", None, "UPSERT")]
    assert current(rows(spark, data)) == [(None, 2, "b", None)]


def test_column_lists_are_checked(spark):
    df = rows(spark, [(1, 1, "a", None, "UPSERT")])
    with pytest.raises(ValueError):
        apply_changes(df, ChangeSpec(keys=["id"], sequence_by="seq", column_list=["nope"]))
    with pytest.raises(ValueError):
        apply_changes(df, ChangeSpec(keys=["id"], sequence_by="seq", stored_as_scd_type=2,
                                     apply_as_truncates=TRUNCATES))
    out = apply_changes(df, ChangeSpec(keys=["id"], sequence_by="seq", column_list=["a"]))
    assert out.columns == ["id", "a"]


def history(df, **options):
    spec = ChangeSpec(keys=["id"], sequence_by="seq", except_column_list=["op"], stored_as_scd_type="type2",
                      apply_as_deletes=DELETES, **options)
    return sorted((tuple(r) for r in apply_changes(df, spec).collect()), key=repr)


def test_late_change_splits_a_version(spark):
    data = [(1, 1, "A", None, "UPSERT"), (1, 3, "A", None, "UPSERT"), (1, 2, "B", None, "UPSERT")]
    assert history(rows(spark, data)) == sorted(
        [(1, 1, "A", None, 1, 2), (1, 2, "B", None, 2, 3), (1, 3, "A", None, 3, None)], key=repr)


def test_untracked_change_updates_in_place(spark):
    data = [(1, 1, "a", "x", "UPSERT"), (1, 2, "a", "y", "UPSERT")]
    assert history(rows(spark, data), track_history_column_list=["a"]) == [(1, 2, "a", "y", 1, None)]


def test_delete_closes_a_version(spark):
    data = [(1, 1, "a", None, "UPSERT"), (1, 4, None, None, "DELETE"), (1, 6, "a", None, "UPSERT")]
    assert history(rows(spark, data)) == sorted([(1, 1, "a", None, 1, 4), (1, 6, "a", None, 6, None)], key=repr)


# ----------------------------------------------------------------- brute force


def replay_type1(changes, deletes=True, ignore_nulls=False):
    """Row-by-row replay in sequence order, the definition the Spark job must match."""
    by_key = {}
    for key in {c[0] for c in changes}:
        mine = [c for c in changes if c[0] == key]
        seqs = sorted({c[1] for c in mine})
        state, payload = None, {}
        for s in seqs:
            at = [c for c in mine if c[1] == s]
            if deletes and any(c[4] == "DELETE" for c in at):
                state, payload = None, {}
                continue
            ups = [c for c in at if c[4] != "DELETE" or not deletes]
            if ignore_nulls:
                for i in (2, 3):
                    vals = [c[i] for c in ups if c[i] is not None]
                    if vals:
                        payload[i] = max(vals)
                state = (key, s, payload.get(2), payload.get(3))
            else:
                best = max(ups, key=lambda c: tuple((v is not None, v) for v in c[:4]))
                state = best[:4]
        if state is not None:
            by_key[key] = state
    return sorted(by_key.values(), key=repr)


change = st.tuples(
    st.sampled_from([1, 2, None]), st.integers(1, 6), st.sampled_from(["a", "b", None]),
    st.sampled_from(["x", "y", None]), st.sampled_from(["UPSERT", "UPSERT", "DELETE"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(change, min_size=1, max_size=12), st.booleans())
def test_type1_matches_replay(spark, changes, ignore_nulls):
    got = current(rows(spark, changes), apply_as_deletes=DELETES, ignore_null_updates=ignore_nulls)
    assert sorted(got, key=repr) == replay_type1(changes, ignore_nulls=ignore_nulls)


# ----------------------------------------------------------------- walks cut into ranges


@pytest.fixture
def many_ranges(spark):
    """Keeps even the smallest feed in as many ranges as there are shuffle partitions."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def replay_type2(changes, ignore_nulls):
    """Row-by-row replay of one version after another, the definition the Spark job must match."""
    out = []
    for key in {c[0] for c in changes}:
        open_version, payload = None, (None, None)
        for seq in sorted({c[1] for c in changes if c[0] == key}):
            at = [c for c in changes if c[:2] == (key, seq)]
            if any(c[4] == "DELETE" for c in at):
                if open_version:
                    out.append((*open_version, seq))
                open_version, payload = None, (None, None)
                continue
            if ignore_nulls:
                new = tuple(max((c[i] for c in at if c[i] is not None), default=payload[i - 2]) for i in (2, 3))
            else:
                new = max((c[2:4] for c in at), key=lambda values: [(v is not None, v) for v in values])
            if open_version and new != payload:
                out.append((*open_version, seq))
            since = open_version[4] if open_version and new == payload else seq
            open_version, payload = (key, seq, *new, since), new
        if open_version:
            out.append((*open_version, None))
    return sorted(out, key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=14), st.booleans())
def test_type2_matches_replay_across_ranges(spark, many_ranges, changes, ignore_nulls):
    assert history(rows(spark, changes), ignore_null_updates=ignore_nulls) == replay_type2(changes, ignore_nulls)


@pytest.mark.parametrize("ignore_nulls", [False, True])
def test_histories_cut_into_ranges_match_sql(spark, many_ranges, sf001, ignore_nulls):
    changes = fleet.upserts_and_deletes(fleet.read_fleet_changes(spark, sf001))
    spec = ChangeSpec(keys=["vehicle_id"], sequence_by="changed_at", apply_as_deletes=fleet.IS_DELETE,
                      except_column_list=fleet.BOOKKEEPING, stored_as_scd_type=2, ignore_null_updates=ignore_nulls)
    sql = fleet.VEHICLE_HISTORY_IGNORING_NULLS_SQL if ignore_nulls else fleet.VEHICLE_HISTORY_SQL
    assert assert_same_rows(apply_changes(changes, spec), sql, sf001) > 0


def test_a_busy_key_is_walked_in_several_ranges(spark, many_ranges):
    data = spark.range(4000).selectExpr("1 AS id", "CAST(id AS STRING) AS seq", "id DIV 2 AS a")
    spec = ChangeSpec(keys=["id"], sequence_by="seq", stored_as_scd_type=2)
    rs = resolve(data, spec)
    cut = cut_into_ranges(dedupe_instants(prepare(data, spec, rs), rs), rs)
    assert cut.groupBy(RANGE).count().where("count < 1500").count() > 3


@pytest.mark.parametrize("sequence", [lambda: "seq", lambda: "SEQ", lambda: F.col("seq"), lambda: F.col("Seq"), lambda: F.struct("seq", "op")])
def test_however_the_sequence_is_given_it_opens_no_version(spark, sequence):
    data = rows(spark, [(1, 1, "A", None, "UPSERT"), (1, 3, "A", None, "UPSERT")])
    spec = ChangeSpec(keys=["id"], sequence_by=sequence(), except_column_list=["op"], stored_as_scd_type="type2")
    assert apply_changes(data, spec).count() == 1


def test_sequences_without_a_number_in_front_are_walked(spark, many_ranges):
    data = rows(spark, [(i % 3, None, "A", None, str(i)) for i in range(30)])
    spec = ChangeSpec(keys=["id"], sequence_by=F.struct("seq", "op"), stored_as_scd_type="type2")
    assert apply_changes(data, spec).count() == 3


def test_history_shuffles_its_ranges_once(spark):
    versions = apply_changes(rows(spark, [(i % 50, i, str(i), None, "UPSERT") for i in range(1000)]),
                             ChangeSpec(keys=["id"], sequence_by="seq", stored_as_scd_type=2))
    assert len(versions.collect()) == 1000
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan.split("Initial Plan")[0]


def test_only_keys_in_which_a_part_begins_are_cut(spark):
    data = spark.range(4000).selectExpr("id % 400 AS id", "id AS seq", "'A' AS a")
    spec = ChangeSpec(keys=["id"], sequence_by="seq", stored_as_scd_type=2)
    rs = resolve(data, spec)
    cut = cut_into_ranges(prepare(data, spec, rs), rs)
    assert cut.where(F.col(RANGE) != WHOLE).select(KEY).distinct().count() <= 8
    assert cut.count() == 4000


def test_changes_cut_into_ranges_are_deduped_without_another_shuffle(spark):
    data = rows(spark, [(1, 1, "A", None, "UPSERT")])
    for ignore_nulls in (False, True):
        spec = ChangeSpec(keys=["id"], sequence_by="seq", stored_as_scd_type=2, ignore_null_updates=ignore_nulls)
        rs = resolve(data, spec)
        cut = cut_into_ranges(prepare(data, spec, rs), rs)
        shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (cut, dedupe_instants(cut, rs))]
        assert shuffles == [1, 1]


def test_a_busy_null_key_with_repeated_changes_has_every_version_once(spark):
    data = spark.range(3000).selectExpr("CAST(NULL AS INT) AS id", "CAST(id DIV 2 AS INT) AS seq", "CAST(id DIV 20 AS STRING) AS a")
    spec = ChangeSpec(keys=["id"], sequence_by="seq", stored_as_scd_type=2)
    found = apply_changes(data.unionByName(spark.range(5).selectExpr("CAST(id AS INT) AS id", "1 AS seq", "'A' AS a")), spec)
    versions = sorted((r._valid_from, r._valid_to, r.a) for r in found.where("id IS NULL").collect() if r._valid_to)
    assert versions == [(10 * i, 10 * i + 10, str(i)) for i in range(149)]
    assert found.count() == 155
