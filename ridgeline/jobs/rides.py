"""Ride-table jobs over a stored bronze table (``trip_loads``).

Each job reads the bronze rows, refines them into silver and writes the
tables a ride pipeline keeps: the silver table in its layouts, the
current-state table, quality reports and views. Outputs are read back from
what was written, so they show what a reader of the table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.audit import utc_date_text
from ridgeline.functions.columns import without
from ridgeline.functions.rides import CURRENT_STATE_KEYS, PARTITION_COLUMN, RIDE_COLUMNS
from ridgeline.jobs.workspace import job_space
from ridgeline.operators import quality
from ridgeline.operators.changes import apply_changes
from ridgeline.operators.outliers import outliers
from ridgeline.plans.rides import SILVER_COLUMNS, current_state, current_state_spec, silver_rides
from ridgeline.sources.export import LANDING_TIME_FORMAT, read_landing_json, write_landing_json
from ridgeline.streaming.change_feed import ChangeTarget
from ridgeline.streaming.rides import QualityGate, read_appends, stream_into_target, stream_silver
from ridgeline.tables import catalog
from ridgeline.workspace import written

# Quality rules on silver rides, rule name to predicate.
SILVER_RULES = {
    "trip_distance": "NOT NULL",
    "tpep_pickup_datetime": "NOT NULL",
    "positive_passengers": "passenger_count > 0",
}
# Rules every silver row must meet before silver is written.
SILVER_FAIL_RULES = {"_row_processing_ts": "NOT NULL", "pep_pickup_date_txt": "NOT NULL"}
# Readers of the filtered silver table see only rides that carried passengers.
PASSENGER_FILTER = "passenger_count > 0"
# Audit columns a bronze reader may leave out; the odd spellings show that case is ignored.
AUDIT_EXCLUSIONS = ["_PROCESSING_TS", "_processing_date", "_File_Name", "no_such_column"]
AUDIT_EXCLUSIONS_STRICT = ["_processing_date", "_PROCESSING_TS", "_file_name"]


def read_trip_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/trip_loads.parquet")


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_rides(read_trip_loads(spark, data_dir))


# --------------------------------------------------------------------------- reads and projections


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored table's current rows, read in batch through the catalog."""
    space = job_space(spark, "snapshot")
    name = space.table("bronze_ny_taxi")
    catalog.write_table(read_trip_loads(spark, data_dir), name, mode="overwrite", location=space.path("bronze"))
    return catalog.read_table(spark, name)


def bronze_without_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze without its audit columns; unknown names in the list are ignored."""
    return without(read_trip_loads(spark, data_dir), AUDIT_EXCLUSIONS)


def bronze_without_audit_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze without its audit columns; a listed name that matches no column is an error."""
    return without(read_trip_loads(spark, data_dir), AUDIT_EXCLUSIONS_STRICT, strict=True)


def silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole bronze table refined into silver in one batch."""
    return _silver(spark, data_dir)


# --------------------------------------------------------------------------- current state


def current_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the current-state table, fill it with the latest ride per route and vendor, read it."""
    space = job_space(spark, "current_state")
    silver = _silver(spark, data_dir)
    name = space.table("silver_ny_taxi_scd1")
    catalog.create_table(
        spark, name, silver.select(*SILVER_COLUMNS).schema, space.path("silver_ny_taxi_scd1"),
        comment="Latest ride of each route and vendor",
    )
    catalog.insert_into(current_state(silver), name, overwrite=True)
    return catalog.read_table(spark, name)


def current_state_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state table written clustered by route and vendor."""
    space = job_space(spark, "current_state_clustered")
    name = space.table("silver_ny_taxi_scd1")
    catalog.write_table(
        current_state(_silver(spark, data_dir)),
        name,
        mode="overwrite",
        cluster_by=CURRENT_STATE_KEYS,
        location=space.path("silver_ny_taxi_scd1"),
    )
    return catalog.read_table(spark, name)


def ride_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the latest ride per route and vendor, tracking all but the audit columns."""
    return apply_changes(_silver(spark, data_dir), current_state_spec(stored_as_scd_type=2))


# --------------------------------------------------------------------------- layouts and views


def short_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """A named, unstored view over silver: the short rides."""
    silver = _silver(spark, data_dir)
    return catalog.named_view(silver.where(F.col("is_short_ride")), "short_rides")


def silver_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written with one folder per landing date, read back through the catalog."""
    space = job_space(spark, "silver_partitioned")
    name = space.table("silver_ny_taxi")
    catalog.write_table(
        _silver(spark, data_dir), name, mode="overwrite", partition_cols=[PARTITION_COLUMN],
        location=space.path("silver_ny_taxi"),
    )
    return catalog.read_table(spark, name).select(*SILVER_COLUMNS)


def silver_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stored so that a lookup by pick-up zone, drop-off zone or vendor alone reads few files."""
    space = job_space(spark, "silver_for_lookups")
    name = space.table("silver_ny_taxi")
    catalog.write_table(catalog.interleaved(_silver(spark, data_dir), CURRENT_STATE_KEYS), name, mode="overwrite", location=space.path("silver_ny_taxi"))
    return catalog.read_table(spark, name)


def silver_filtered_for_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver row stored; readers see only rides with passengers."""
    space = job_space(spark, "silver_row_filter")
    name = space.table("silver_ny_taxi")
    catalog.write_table(_silver(spark, data_dir), name, mode="overwrite", location=space.path("silver_ny_taxi"))
    return catalog.row_filter_view(spark, name, f"{space.schema}_silver_ny_taxi_visible", PASSENGER_FILTER)


# --------------------------------------------------------------------------- expectations


def _write_silver_with_rules(spark: SparkSession, data_dir: str, job: str, warn=None, drop=None, fail=None):
    """Check fail rules, write silver without dropped rows and count every rule meanwhile; returns (table, counts)."""
    space = job_space(spark, job)
    silver = _silver(spark, data_dir)
    rules = {"warn": warn or {}, "drop": drop or {}, "fail": fail or {}}
    quality.refuse_violations(silver, rules["fail"])
    counted = quality.CountedRules(rules)
    name = space.table("silver_ny_taxi")
    catalog.write_table(
        quality.expect_or_drop(counted.watch(silver), rules["drop"]), name, mode="overwrite", location=space.path("silver_ny_taxi")
    )
    metrics = space.table("silver_ny_taxi_expectations")
    catalog.write_table(
        spark.createDataFrame(counted.counts(), quality.COUNTS_SCHEMA), metrics, mode="overwrite", location=space.path("expectations")
    )
    return name, metrics


def silver_expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes and failures per rule over silver, with every row still written."""
    _, metrics = _write_silver_with_rules(spark, data_dir, "silver_expect_report", warn=SILVER_RULES)
    return catalog.read_table(spark, metrics).select("rule", "passed", "failed")


def silver_drop_failing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written with only the rows that pass every rule."""
    name, _ = _write_silver_with_rules(spark, data_dir, "silver_expect_or_drop", drop=SILVER_RULES)
    return catalog.read_table(spark, name)


def silver_fail_on_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written only if every row passes the fail rules; otherwise the job stops, naming the rule."""
    name, _ = _write_silver_with_rules(spark, data_dir, "silver_expect_or_fail", fail=SILVER_FAIL_RULES)
    return catalog.read_table(spark, name)


# --------------------------------------------------------------------------- reference SQL

_RIDES = ", ".join([PARTITION_COLUMN, *RIDE_COLUMNS])

BRONZE_WITHOUT_AUDIT_SQL = f"SELECT {_RIDES} FROM trip_loads"

SILVER_RIDES_SQL_NO_CLOCK = f"""
SELECT {_RIDES}, coalesce(trip_distance < 1, false) AS is_short_ride, _processing_ts AS _row_processing_ts
FROM trip_loads
"""

TABLE_SNAPSHOT_SQL = "SELECT * FROM trip_loads"

SILVER_EXPECTATION_REPORT_SQL = """
SELECT 'trip_distance' AS rule, count(*) FILTER (WHERE trip_distance IS NOT NULL) AS passed,
       count(*) FILTER (WHERE trip_distance IS NULL) AS failed FROM trip_loads
UNION ALL
SELECT 'tpep_pickup_datetime', count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL),
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) FROM trip_loads
UNION ALL
SELECT 'positive_passengers', count(*) FILTER (WHERE coalesce(passenger_count > 0, false)),
       count(*) FILTER (WHERE NOT coalesce(passenger_count > 0, false)) FROM trip_loads
"""

CURRENT_RIDE_SQL_NO_CLOCK = f"""
SELECT {_RIDES}, is_short_ride, _row_processing_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY DOLocationID, PULocationID, VendorID
      ORDER BY tpep_pickup_datetime DESC NULLS LAST, _row_processing_ts DESC NULLS LAST,
               {", ".join(f"{c} DESC NULLS LAST" for c in [PARTITION_COLUMN, *RIDE_COLUMNS, "is_short_ride"])}) AS rn
  FROM ({SILVER_RIDES_SQL_NO_CLOCK}))
WHERE rn = 1
"""


# --------------------------------------------------------------------------- streams over bronze


# Rules of the streaming quality gate: a warn rule and a drop rule.
STREAM_WARN = {"tpep_dropoff_datetime": "NOT NULL"}
STREAM_DROP = {"valid_distance": "trip_distance >= 0"}


def _bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_appends(spark, f"{data_dir}/trip_loads.parquet", read_trip_loads(spark, data_dir).schema)


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver appended by a triggered stream over bronze; a second run from the checkpoint adds nothing."""
    space = job_space(spark, "silver_stream")
    for _ in range(2):
        stream_silver(_bronze_stream(spark, data_dir), space.path("silver"), space.path("checkpoints/silver"))
    catalog.register_table(spark, space.table("silver_ny_taxi"), space.path("silver"))
    return catalog.read_table(spark, space.table("silver_ny_taxi")).select(*SILVER_COLUMNS)


def quality_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rule totals of a streamed quality gate: a warn rule counted, a drop rule enforced."""
    space = job_space(spark, "quality_gate")
    gate = QualityGate(spark, space.path("gate"), warn=STREAM_WARN, drop=STREAM_DROP)
    for _ in range(2):
        gate.run(_bronze_stream(spark, data_dir))
    return gate.totals().select("rule", "severity", "passed", "failed")


def current_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state table kept by upserting streamed silver rows micro-batch by micro-batch."""
    space = job_space(spark, "current_state_stream")
    target = ChangeTarget(spark, space.path("current_state"), current_state_spec(), writer="silver_stream")
    for _ in range(2):
        stream_into_target(
            silver_rides(_bronze_stream(spark, data_dir)), target, space.path("checkpoints/current_state")
        )
    return target.bind(_silver(spark, data_dir)).read()


# --------------------------------------------------------------------------- JSON landing round trips


def export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride rows written as compressed JSON files under date folders and read back with the declared schema."""
    space = job_space(spark, "landing_export")
    rides = read_trip_loads(spark, data_dir).select(PARTITION_COLUMN, *RIDE_COLUMNS)
    write_landing_json(rides, space.path("landing"), compression="gzip")
    return read_landing_json(spark, space.path("landing"))


def end_to_end_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land known rides as JSON files, fully refresh the pipeline, and diff silver with the expected rows.

    Returns the rows counted more often on one side (``actual_only`` or
    ``expected_only``); a correct run returns none. The current-state table
    must hold one row per route and vendor, or the check fails.
    """
    from ridgeline.plans.pipeline import RidePipeline
    from ridgeline.sources.landing import FolderLanding

    space = job_space(spark, "end_to_end")
    rides = read_trip_loads(spark, data_dir).select(PARTITION_COLUMN, *RIDE_COLUMNS)
    write_landing_json(rides, space.path("landing"), time_format=LANDING_TIME_FORMAT)
    pipeline = RidePipeline(spark, space.path("pipeline"), schema=space.schema, run_id="check")
    pipeline.full_refresh(FolderLanding(spark, space.path("landing")))
    current = pipeline.current_state()
    repeated = current.groupBy(*CURRENT_STATE_KEYS).count().where("count > 1").limit(1).count()
    if repeated:
        raise AssertionError("current-state table holds more than one row for a route and vendor")
    expected = rides.select("*", F.coalesce(F.col("trip_distance") < 1, F.lit(False)).alias("is_short_ride"))
    return quality.table_diff(
        pipeline.silver(), expected, ignore=["_row_processing_ts", "_processing_ts", "_processing_date"],
        labels=("actual_only", "expected_only"),
    )


QUALITY_GATE_SQL = """
SELECT 'tpep_dropoff_datetime' AS rule, 'warn' AS severity,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NOT NULL) AS passed,
       count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS failed FROM trip_loads
UNION ALL
SELECT 'valid_distance', 'drop', count(*) FILTER (WHERE coalesce(trip_distance >= 0, false)),
       count(*) FILTER (WHERE NOT coalesce(trip_distance >= 0, false)) FROM trip_loads
"""

EXPORT_ROUNDTRIP_SQL = f"SELECT {_RIDES} FROM trip_loads"

END_TO_END_CHECK_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS side, {_RIDES}, CAST(NULL AS BOOLEAN) AS is_short_ride FROM trip_loads WHERE false
"""


# --------------------------------------------------------------------------- monitoring jobs


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing folder: rides, rides whose pick-up day is more than a day before the folder date, worst lag.

    Late files make the current state move backwards in time for a route; this
    report shows where and by how much. One aggregation with map-side partial
    counts per folder date.
    """
    bronze = read_trip_loads(spark, data_dir)
    folder = F.to_date(F.col(PARTITION_COLUMN))
    lag_days = F.datediff(folder, F.to_date(utc_date_text(F.col("tpep_pickup_datetime"))))
    return bronze.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(lag_days > 1).alias("late_rides"),
        F.max(lag_days).alias("max_lag_days"),
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose fare is far from what their route usually costs; a rewritten file counts as last loaded."""
    loads, file = read_trip_loads(spark, data_dir), [PARTITION_COLUMN, "_file_name"]
    newest = written(loads.groupBy(*file).agg(F.max("_processing_ts").alias("_processing_ts")), "newest-loads")
    found = outliers(loads.join(newest, [*file, "_processing_ts"]), ["PULocationID", "DOLocationID", "RatecodeID"], "fare_amount")
    return found.select(
        *file, "PULocationID", "DOLocationID", "RatecodeID", "VendorID", "tpep_pickup_datetime", "trip_distance", "fare_amount", "low_limit", "high_limit")


FARE_OUTLIERS_SQL = """
WITH newest AS (
  SELECT pep_pickup_date_txt, _file_name, max(_processing_ts) AS _processing_ts FROM trip_loads GROUP BY ALL),
rides AS (
  SELECT t.*, (PULocationID, DOLocationID, RatecodeID) AS route FROM trip_loads t JOIN newest USING (pep_pickup_date_txt, _file_name, _processing_ts)
  WHERE isfinite(fare_amount)),
ranked AS (
  SELECT route, CAST(fare_amount AS DOUBLE) AS fare, row_number() OVER (PARTITION BY route ORDER BY fare_amount) AS place,
         count(*) OVER (PARTITION BY route) AS fares FROM rides),
quartiles AS (
  SELECT route, min(fare) FILTER (4 * place >= fares) AS q1, min(fare) FILTER (4 * place >= 3 * fares) AS q3 FROM ranked GROUP BY route),
limits AS (SELECT route, q1 - 1.5 * (q3 - q1) AS low_limit, q3 + 1.5 * (q3 - q1) AS high_limit FROM quartiles)
SELECT pep_pickup_date_txt, _file_name, PULocationID, DOLocationID, RatecodeID, VendorID, tpep_pickup_datetime, trip_distance,
       fare_amount, low_limit, high_limit
FROM rides r JOIN limits l ON r.route IS NOT DISTINCT FROM l.route WHERE fare_amount < low_limit OR fare_amount > high_limit
"""


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides loaded more than once from the same file with different fare, tip or total.

    A ride is identified by route, vendor, pick-up and drop-off time and the
    file it came from. For each ride with more than one set of money values:
    how many distinct sets, and the total of its first and of its latest load.
    """
    bronze = read_trip_loads(spark, data_dir).where(F.col("tpep_pickup_datetime").isNotNull())
    ride = ["DOLocationID", "PULocationID", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "_file_name"]
    money = F.struct("fare_amount", "tip_amount", "total_amount")
    return (
        bronze.groupBy(*ride)
        .agg(
            F.count_distinct(money).alias("versions"),
            (F.min("_processing_ts") < F.max("_processing_ts")).alias("reloaded"),
            F.min_by("total_amount", F.struct("_processing_ts", "total_amount")).alias("first_total"),
            F.max_by("total_amount", F.struct("_processing_ts", "total_amount")).alias("latest_total"),
        )
        .where("reloaded AND versions > 1")
        .drop("reloaded")
    )


LATE_LANDINGS_SQL = f"""
SELECT {PARTITION_COLUMN}, count(*) AS rides,
       count(*) FILTER (WHERE CAST({PARTITION_COLUMN} AS DATE) - CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) > 1)
         AS late_rides,
       max(CAST({PARTITION_COLUMN} AS DATE) - CAST(timezone('UTC', tpep_pickup_datetime) AS DATE)) AS max_lag_days
FROM trip_loads GROUP BY {PARTITION_COLUMN}
"""

CORRECTIONS_SQL = """
SELECT DOLocationID, PULocationID, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, _file_name,
       count(DISTINCT {'f': fare_amount, 't': tip_amount, 'a': total_amount}) AS versions,
       arg_min_null(total_amount, {'p': _processing_ts, 'a': coalesce(total_amount, '-inf'::FLOAT)}) AS first_total,
       arg_max_null(total_amount, {'p': _processing_ts, 'a': coalesce(total_amount, '-inf'::FLOAT)}) AS latest_total
FROM trip_loads WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY DOLocationID, PULocationID, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, _file_name
HAVING count(DISTINCT {'f': fare_amount, 't': tip_amount, 'a': total_amount}) > 1 AND min(_processing_ts) < max(_processing_ts)
"""
