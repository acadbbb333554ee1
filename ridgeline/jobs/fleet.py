"""Vehicle-register jobs over the ``fleet_changes`` feed.

The feed is at-least-once and out of order: one row per delivered change with
``op`` ``UPSERT``, ``DELETE`` or ``TRUNCATE`` (reset of the whole register).
These jobs keep the register as a current-state (type 1) table or as a
history (type 2) table, in one batch or delivery by delivery.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``fleet_changes``; tests compare the jobs with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.jobs.workspace import job_space
from ridgeline.operators.changes import ChangeSpec, apply_changes
from ridgeline.streaming.change_feed import ChangeTarget
from ridgeline.streaming.published import PublishedTarget
from ridgeline.tables.catalog import read_table
from ridgeline.workspace import fresh_folder

FLEET_COLUMNS = [
    "change_id",
    "vehicle_id",
    "changed_at",
    "op",
    "vendor_id",
    "base_name",
    "vehicle_status",
    "seat_count",
    "wheelchair_ok",
    "plate",
    "note",
    "delivery",
]
KEY = ["vehicle_id"]
SEQUENCE = "changed_at"
IS_DELETE = "op = 'DELETE'"
IS_TRUNCATE = "op = 'TRUNCATE'"
# Bookkeeping columns of the feed that the register does not keep.
BOOKKEEPING = ["change_id", "op", "delivery"]
# The past instant of the as-of register.
AS_OF = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)


# The vehicle changes as a landed JSON feed: what its table keeps, and fields that a file may lack.
FLEET_FEED_SELECT = [
    "delivery", "change_id", "vehicle_id", "CAST(changed_at AS TIMESTAMP) AS changed_at", "op", "vendor_id", "base_name", "vehicle_status",
    "seat_count", "wheelchair_ok", "plate", "note", "_processing_date", "_processing_ts", "_file_name", "_rescued_data",
]
FLEET_FEED_DROP = ["note", "_rescued_data", "no_such_column"]
FLEET_FEED_FIELDS = {
    "vehicle_id": "bigint", "vendor_id": "bigint", "base_name": "string", "vehicle_status": "string", "seat_count": "bigint",
    "wheelchair_ok": "boolean", "plate": "string", "note": "string",
}


def read_fleet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/fleet_changes.parquet")


def upserts_and_deletes(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("op").isin("UPSERT", "DELETE"))


def delivery_batches(changes: DataFrame, batches: int) -> list[tuple[int, int]]:
    """Split the delivery numbers into ``batches`` ascending ranges (inclusive bounds).

    Only the distinct delivery numbers reach the driver: one per daily delivery.
    """
    numbers = sorted(r[0] for r in changes.select("delivery").distinct().collect() if r[0] is not None)
    if not numbers:
        return []
    size = max(1, -(-len(numbers) // max(1, batches)))
    return [(numbers[i], numbers[min(i + size, len(numbers)) - 1]) for i in range(0, len(numbers), size)]


def apply_by_delivery(
    spark: SparkSession, changes: DataFrame, spec: ChangeSpec, name: str, batches: int = 6, replay: bool = True
) -> DataFrame:
    """Apply ``changes`` to a fresh incremental target, ascending delivery ranges as batches.

    With ``replay`` the middle batch is delivered a second time under a new batch
    id, as happens when a delivery is re-sent after a stop; the target must not
    change.
    """
    target = ChangeTarget(spark, fresh_folder(spark, name), spec)
    ranges = delivery_batches(changes, batches)
    for batch_id, (lo, hi) in enumerate(ranges):
        target.apply_batch(changes.where(F.col("delivery").between(lo, hi)), batch_id)
    if replay and ranges:
        lo, hi = ranges[len(ranges) // 2]
        target.apply_batch(changes.where(F.col("delivery").between(lo, hi)), len(ranges))
    return target.read()


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, how many changes were new, repeated, late or cleared by a reset, to watch the feed's health.

    A vehicle's greatest change time is taken per delivery first, so the windows hold a row for each delivery and not
    for each change.
    """
    changes = read_fleet_changes(spark, data_dir)
    resets = F.max(F.when(F.expr(IS_TRUNCATE), F.col(SEQUENCE)))
    upto = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)
    deliveries = changes.groupBy("delivery").agg(F.count("*").alias("changes"), resets.alias("reset")).withColumn("reset", F.max("reset").over(upto))
    before = Window.partitionBy("vehicle").orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    newest = changes.where(~F.expr(IS_TRUNCATE)).groupBy(F.struct(*KEY).alias("vehicle"), "delivery").agg(F.max(SEQUENCE).alias("newest"))
    newest = newest.select("vehicle", "delivery", F.max("newest").over(before).alias("earlier"))

    first = changes.groupBy("change_id").agg(F.min(F.struct("delivery", *KEY, SEQUENCE, "op")).alias("change")).select("change.*")
    first = first.withColumn("vehicle", F.struct(*KEY)).join(newest, ["vehicle", "delivery"], "left")
    judged = first.join(deliveries, "delivery").select(
        "delivery", "changes",
        F.when(F.expr(IS_TRUNCATE), "new").when(F.col(SEQUENCE) <= F.col("reset"), "ignored").when(F.col(SEQUENCE) < F.col("earlier"), "late").otherwise("new").alias("kind"))
    counts = judged.groupBy("delivery").agg(F.count("*").alias("firsts"), *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("new", "late", "ignored")])
    count = {name: F.coalesce(name, F.lit(0)) for name in ("firsts", "new", "late", "ignored")}
    return deliveries.join(counts, "delivery", "left").select(
        "delivery", "changes", count["new"].alias("new_changes"), (F.col("changes") - count["firsts"]).alias("repeated"),
        count["late"].alias("late"), count["ignored"].alias("ignored"))


DELIVERY_AUDIT_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY delivery) > 1 AS again FROM fleet_changes),
judged AS (
  SELECT c.delivery, CASE
    WHEN again THEN 'repeated'
    WHEN op <> 'TRUNCATE' AND changed_at <= (
      SELECT max(t.changed_at) FROM fleet_changes t WHERE t.op = 'TRUNCATE' AND t.delivery <= c.delivery) THEN 'ignored'
    WHEN op <> 'TRUNCATE' AND changed_at < (
      SELECT max(e.changed_at) FROM fleet_changes e
      WHERE e.op <> 'TRUNCATE' AND e.delivery < c.delivery AND e.vehicle_id IS NOT DISTINCT FROM c.vehicle_id) THEN 'late'
    ELSE 'new' END AS kind
  FROM numbered c)
SELECT delivery, count(*) AS changes, count(*) FILTER (kind = 'new') AS new_changes, count(*) FILTER (kind = 'repeated') AS repeated,
       count(*) FILTER (kind = 'late') AS late, count(*) FILTER (kind = 'ignored') AS ignored
FROM judged GROUP BY delivery
"""


# --------------------------------------------------------------------------- type 1 jobs


def register_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle: its change with the greatest ``changed_at``; every op is an ordinary change.

    History options are accepted with type 1 and have no effect.
    """
    spec = ChangeSpec(
        keys=KEY,
        sequence_by=SEQUENCE,
        stored_as_scd_type=1,
        track_history_except_column_list=["note"],
    )
    return apply_changes(read_fleet_changes(spark, data_dir), spec)


def register_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-change register maintained delivery by delivery; equals :func:`register_latest`."""
    spec = ChangeSpec(keys=KEY, sequence_by=SEQUENCE)
    return apply_by_delivery(spark, read_fleet_changes(spark, data_dir), spec, "fleet_register_incremental")


def register_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current register where a delete removes a vehicle until a later change restores it."""
    spec = ChangeSpec(keys=KEY, sequence_by=SEQUENCE, apply_as_deletes=IS_DELETE)
    return apply_changes(upserts_and_deletes(read_fleet_changes(spark, data_dir)), spec)


def register_with_truncates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current register where a reset clears every vehicle changed at or before it."""
    changes = read_fleet_changes(spark, data_dir).where(F.col("op").isin("UPSERT", "TRUNCATE"))
    spec = ChangeSpec(keys=KEY, sequence_by=SEQUENCE, apply_as_truncates=IS_TRUNCATE)
    return apply_changes(changes, spec)


def register_ignore_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current register where a NULL in an update keeps the earlier value."""
    changes = read_fleet_changes(spark, data_dir).where(F.col("op") == "UPSERT")
    spec = ChangeSpec(keys=KEY, sequence_by=SEQUENCE, ignore_null_updates=True)
    return apply_changes(changes, spec)


def register_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current register storing only a listed subset of columns."""
    spec = ChangeSpec(
        keys=KEY,
        sequence_by=SEQUENCE,
        apply_as_deletes=IS_DELETE,
        column_list=["vehicle_id", "changed_at", "vehicle_status", "seat_count"],
    )
    return apply_changes(upserts_and_deletes(read_fleet_changes(spark, data_dir)), spec)


def register_except_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current register storing all but the bookkeeping columns and the note."""
    spec = ChangeSpec(
        keys=KEY,
        sequence_by=SEQUENCE,
        apply_as_deletes=IS_DELETE,
        except_column_list=["change_id", "op", "note", "delivery"],
    )
    return apply_changes(upserts_and_deletes(read_fleet_changes(spark, data_dir)), spec)


def _full_spec() -> ChangeSpec:
    return ChangeSpec(
        keys=KEY,
        sequence_by=SEQUENCE,
        apply_as_deletes=IS_DELETE,
        apply_as_truncates=IS_TRUNCATE,
        ignore_null_updates=True,
        except_column_list=BOOKKEEPING,
    )


def register_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register from the raw feed, delivery by delivery, with every option on."""
    return apply_by_delivery(spark, read_fleet_changes(spark, data_dir), _full_spec(), "fleet_register_full")


def register_changes(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """What each delivery changed in the register of :func:`register_full`, as published for other systems.

    The last batch is delivered once more under a new batch id, which must publish nothing.
    """
    changes = read_fleet_changes(spark, data_dir)
    space = job_space(spark, "register_changes")
    published = PublishedTarget(ChangeTarget(spark, space.path("register"), _full_spec()), space.table("register_changes"), "delivery")
    ranges = delivery_batches(changes, batches)
    for batch_id, (lo, hi) in enumerate([*ranges, *ranges[-1:]] or [(0, 0)]):
        published.apply_batch(changes.where(F.col("delivery").between(lo, hi)), batch_id)
    return read_table(spark, published.table)


def register_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """The register as it stood at ``instant``: only changes made at or before it count."""
    changes = upserts_and_deletes(read_fleet_changes(spark, data_dir)).where(F.col(SEQUENCE) <= F.lit(instant))
    spec = ChangeSpec(
        keys=KEY,
        sequence_by=SEQUENCE,
        apply_as_deletes=IS_DELETE,
        column_list=[
            "vehicle_id",
            "changed_at",
            "vendor_id",
            "base_name",
            "vehicle_status",
            "seat_count",
            "wheelchair_ok",
            "plate",
        ],
    )
    return apply_changes(changes, spec)


# --------------------------------------------------------------------------- type 2 jobs


def _history_spec(**options) -> ChangeSpec:
    return ChangeSpec(
        keys=KEY,
        sequence_by=SEQUENCE,
        apply_as_deletes=IS_DELETE,
        except_column_list=BOOKKEEPING,
        stored_as_scd_type="type2",
        **options,
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each vehicle's entry with its validity interval."""
    return apply_changes(upserts_and_deletes(read_fleet_changes(spark, data_dir)), _history_spec())


def history_track_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """History where only a change of status opens a new version."""
    spec = _history_spec(track_history_column_list=["vehicle_status"])
    return apply_changes(upserts_and_deletes(read_fleet_changes(spark, data_dir)), spec)


def history_track_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """History where every column but the plate and the note opens a new version."""
    spec = _history_spec(track_history_except_column_list=["plate", "note"])
    return apply_changes(upserts_and_deletes(read_fleet_changes(spark, data_dir)), spec)


def history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history maintained delivery by delivery; late changes split versions correctly."""
    changes = upserts_and_deletes(read_fleet_changes(spark, data_dir))
    return apply_by_delivery(spark, changes, _history_spec(), "fleet_history_incremental")


def vehicle_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of :func:`history_full`, from all changes at once."""
    return apply_changes(upserts_and_deletes(read_fleet_changes(spark, data_dir)), _history_spec(ignore_null_updates=True))


def history_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """History delivery by delivery with deletes and ignored NULL updates."""
    changes = upserts_and_deletes(read_fleet_changes(spark, data_dir))
    spec = _history_spec(ignore_null_updates=True)
    return apply_by_delivery(spark, changes, spec, "fleet_history_full")


# --------------------------------------------------------------------------- reference SQL

_ALL = ", ".join(FLEET_COLUMNS)


def _greatest_first(columns: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


LATEST_VEHICLE_SQL = f"""
SELECT {_ALL} FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id
      ORDER BY changed_at DESC, {_greatest_first(FLEET_COLUMNS)}) AS rn
  FROM fleet_changes)
WHERE rn = 1
"""


def _latest_live_sql(columns: list[str], where: str) -> str:
    cols = ", ".join(columns)
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id
      ORDER BY changed_at DESC, (op = 'DELETE') DESC, {_greatest_first(columns)}) AS rn
  FROM fleet_changes WHERE {where})
WHERE rn = 1 AND op <> 'DELETE'
"""


LIVE_VEHICLE_SQL = _latest_live_sql(FLEET_COLUMNS, "op IN ('UPSERT', 'DELETE')")

LIVE_VEHICLE_STATUS_SQL = _latest_live_sql(
    ["vehicle_id", "changed_at", "vehicle_status", "seat_count"], "op IN ('UPSERT', 'DELETE')"
)

_REGISTER_COLUMNS = ["vehicle_id", "changed_at", "vendor_id", "base_name", "vehicle_status", "seat_count",
                     "wheelchair_ok", "plate"]

LIVE_VEHICLE_WITHOUT_NOTE_SQL = _latest_live_sql(_REGISTER_COLUMNS, "op IN ('UPSERT', 'DELETE')")

VEHICLES_AS_OF_SQL = _latest_live_sql(
    _REGISTER_COLUMNS,
    "op IN ('UPSERT', 'DELETE') AND changed_at <= TIMESTAMPTZ '2025-02-15 00:00:00+00'",
)

VEHICLES_AFTER_RESET_SQL = f"""
WITH reset AS (SELECT max(changed_at) AS t FROM fleet_changes WHERE op = 'TRUNCATE')
SELECT {_ALL} FROM (
  SELECT c.*, row_number() OVER (PARTITION BY vehicle_id
      ORDER BY changed_at DESC, {_greatest_first(FLEET_COLUMNS)}) AS rn
  FROM fleet_changes c, reset
  WHERE c.op = 'UPSERT' AND (reset.t IS NULL OR c.changed_at > reset.t))
WHERE rn = 1
"""


def _latest_non_null_sql(columns: list[str], rows: str, floor: str | None) -> str:
    """Per key, each column's latest non-NULL value (ties to the greatest) above an optional floor."""
    live = f"(k.floor IS NULL OR r.changed_at > k.floor)" if floor else "TRUE"
    picks = ",\n  ".join(
        f"max({{'s': r.changed_at, 'v': r.{c}}}) FILTER (WHERE r.op = 'UPSERT' AND r.{c} IS NOT NULL AND {live}).v AS {c}"
        for c in columns
        if c != "vehicle_id"
    )
    floor_sql = floor or "NULL"
    return f"""
WITH r AS ({rows}),
k AS (
  SELECT vehicle_id,
         max(changed_at) FILTER (WHERE op = 'UPSERT') AS last_upsert,
         {floor_sql} AS floor
  FROM r GROUP BY vehicle_id)
SELECT k.vehicle_id,
  {picks}
FROM r JOIN k ON r.vehicle_id IS NOT DISTINCT FROM k.vehicle_id
WHERE k.last_upsert IS NOT NULL AND (k.floor IS NULL OR k.last_upsert > k.floor)
GROUP BY k.vehicle_id
"""


VEHICLES_IGNORING_NULLS_SQL = (
    "SELECT " + _ALL + " FROM ("
    + _latest_non_null_sql(FLEET_COLUMNS, "SELECT * FROM fleet_changes WHERE op = 'UPSERT'", None)
    + ")"
)

_FULL_COLUMNS = [c for c in FLEET_COLUMNS if c not in BOOKKEEPING]

VEHICLES_FULL_FEED_SQL = (
    "SELECT " + ", ".join(_FULL_COLUMNS) + " FROM ("
    + _latest_non_null_sql(
        _FULL_COLUMNS,
        "SELECT c.* FROM fleet_changes c WHERE c.op IN ('UPSERT', 'DELETE') AND c.changed_at > "
        "coalesce((SELECT max(changed_at) FROM fleet_changes WHERE op = 'TRUNCATE'), TIMESTAMPTZ '0001-01-01 00:00:00+00')",
        "max(changed_at) FILTER (WHERE op = 'DELETE')",
    )
    + ")"
)


def _history_sql(tracked: list[str], ignore_nulls: bool) -> str:
    stored = _FULL_COLUMNS
    payload = [c for c in stored if c != "vehicle_id"]
    if ignore_nulls:
        instants = f"""
  SELECT vehicle_id, changed_at, bool_or(op = 'DELETE') AS is_del,
    {", ".join(f"CASE WHEN NOT bool_or(op = 'DELETE') THEN max({c}) FILTER (WHERE op = 'UPSERT') END AS {c}"
             for c in payload if c != "changed_at")}
  FROM fleet_changes WHERE op IN ('UPSERT', 'DELETE') GROUP BY vehicle_id, changed_at"""
        filled = f"""
  SELECT vehicle_id, changed_at, is_del,
    {", ".join(f"CASE WHEN NOT is_del THEN last_value({c} IGNORE NULLS) OVER seg END AS {c}" for c in payload if c != "changed_at")}
  FROM (SELECT *, sum(CASE WHEN is_del THEN 1 ELSE 0 END) OVER (PARTITION BY vehicle_id ORDER BY changed_at
                    ROWS UNBOUNDED PRECEDING) AS seg FROM d0)
  WINDOW seg AS (PARTITION BY vehicle_id, seg ORDER BY changed_at ROWS UNBOUNDED PRECEDING)"""
    else:
        instants = f"""
  SELECT {", ".join(stored)}, is_del FROM (
    SELECT *, op = 'DELETE' AS is_del, row_number() OVER (PARTITION BY vehicle_id, changed_at
        ORDER BY (op = 'DELETE') DESC, {_greatest_first(stored)}) AS rn
    FROM fleet_changes WHERE op IN ('UPSERT', 'DELETE'))
  WHERE rn = 1"""
        filled = "SELECT * FROM d0"
    differs = " OR ".join(f"lag({c}) OVER w IS DISTINCT FROM {c}" for c in tracked) or "FALSE"
    return f"""
WITH d0 AS ({instants}),
d AS ({filled}),
x AS (
  SELECT *, NOT is_del AND (lag(is_del) OVER w IS NULL OR lag(is_del) OVER w OR {differs}) AS opens
  FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY changed_at)),
z AS (
  SELECT *, max(CASE WHEN opens THEN changed_at END) OVER (PARTITION BY vehicle_id ORDER BY changed_at
              ROWS UNBOUNDED PRECEDING) AS _valid_from,
         lead(changed_at) OVER w AS _valid_to,
         lead(opens) OVER w AS next_opens, lead(is_del) OVER w AS next_del
  FROM x WINDOW w AS (PARTITION BY vehicle_id ORDER BY changed_at))
SELECT {", ".join(stored)}, _valid_from, _valid_to FROM z
WHERE NOT is_del AND (next_opens IS NULL OR next_opens OR next_del)
"""


_TRACK_ALL = [c for c in _FULL_COLUMNS if c not in ("vehicle_id", "changed_at")]

VEHICLE_HISTORY_SQL = _history_sql(_TRACK_ALL, ignore_nulls=False)
VEHICLE_STATUS_HISTORY_SQL = _history_sql(["vehicle_status"], ignore_nulls=False)
VEHICLE_HISTORY_BUT_PLATE_NOTE_SQL = _history_sql(
    [c for c in _TRACK_ALL if c not in ("plate", "note")], ignore_nulls=False
)
VEHICLE_HISTORY_IGNORING_NULLS_SQL = _history_sql(_TRACK_ALL, ignore_nulls=True)


# --------------------------------------------------------------------------- declared target

# Declared vehicle table: schema, layout, reader filter and rules at three severities.
DECLARED_SCHEMA = "vehicle_id BIGINT, vehicle_status STRING, seat_count INT, change_date STRING"
DECLARED_WARN = {"vehicle_id": "NOT NULL"}
DECLARED_DROP = {"vehicle_status": "NOT NULL"}
DECLARED_FAIL = {"change_date": "NOT NULL"}
DECLARED_FILTER = "vehicle_id > 0"


def declared_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every change into a declared vehicle table, delivery range by delivery range.

    Returns what a reader of the table sees through its row filter.
    """
    from ridgeline.functions.audit import utc_date_text
    from ridgeline.tables.declared import DeclaredTable

    space = job_space(spark, "fleet_declared")
    table = DeclaredTable(
        name=space.table("vehicle_register"),
        location=space.path("vehicle_register"),
        schema=DECLARED_SCHEMA,
        comment="Vehicle register changes as delivered",
        table_properties={"quality": "silver", "source": "fleet_changes"},
        spark_conf={"spark.sql.files.maxRecordsPerFile": "1000000"},
        partition_cols=["change_date"],
        cluster_by=["vehicle_id"],
        row_filter=DECLARED_FILTER,
        expect_all=DECLARED_WARN,
        expect_all_or_drop=DECLARED_DROP,
        expect_all_or_fail=DECLARED_FAIL,
    )
    table.create(spark)
    changes = read_fleet_changes(spark, data_dir).withColumn("change_date", utc_date_text(F.col("changed_at")))
    for lo, hi in delivery_batches(changes, 3):
        table.append(changes.where(F.col("delivery").between(lo, hi)))
    return table.read(spark)


DECLARED_REGISTER_SQL = """
SELECT vehicle_id, vehicle_status, seat_count, strftime(timezone('UTC', changed_at), '%Y-%m-%d') AS change_date
FROM fleet_changes
WHERE vehicle_status IS NOT NULL AND vehicle_id > 0
"""
