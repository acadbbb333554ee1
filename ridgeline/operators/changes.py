"""Apply a change feed to a keyed target, as a current-state or a history table.

A change feed is any DataFrame plus a key, a sequence and optional predicates
that mark deletes and whole-table resets (truncates). Two targets are built:

* **type 1** keeps one row per key: the payload of the key's latest change;
* **type 2** keeps one row per version of a key, with ``_valid_from``
  (inclusive) and ``_valid_to`` (exclusive, NULL while open).

The result depends only on the set of changes, never on their order, batching
or repeats:

* Of the changes sharing a key and a sequence value one survives: a delete if
  any, else the greatest by the stored columns compared left to right, NULL
  lowest. With ``ignore_null_updates`` tied upserts merge instead, each column
  taking its greatest non-NULL value.
* NULL keys match each other; a NULL sequence is an error.
* A delete removes its key (type 1) or closes the open version (type 2), and
  its sequence is remembered so an older update arriving later cannot revive
  the key. With ``ignore_null_updates`` a NULL never takes a value from before
  the key's last delete.
* Changes at or below the greatest truncate sequence are discarded. Type 2
  targets refuse truncates.

Type 1 is computed as a per-key summary of ``max`` aggregates, so map-side
partial aggregation collapses hot keys before the shuffle and summaries of
separate batches merge with the same aggregate. Type 2 shuffles the changes
by key, dedupes them per key and sequence, then walks each key's changes in
sequence order with window functions. A key with very many changes is cut into
ranges, so that they are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from ridgeline.functions.columns import resolve_names
from ridgeline.workspace import written

SEQ = "__seq"
DEL = "__is_delete"
TRUNC = "__is_truncate"
LAST_DEL = "__last_delete"
LAST_UPSERT = "__last_upsert"
WINNER = "__winner"
VALID_FROM = "_valid_from"
VALID_TO = "_valid_to"


def q(name: str) -> Column:
    """A column by exact name, safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def _as_column(value: Column | str | None) -> Column | None:
    if value is None:
        return None
    return F.expr(value) if isinstance(value, str) else value


def scd_type(value: int | str | None) -> int:
    """Normalise the SCD type, written ``1``, ``"1"``, ``2``, ``"2"`` or ``"type2"``."""
    text = str(1 if value is None else value).strip().lower().removeprefix("type")
    if text not in ("1", "2"):
        raise ValueError(f"stored_as_scd_type must be 1 or 2 (or 'type2'), got {value!r}")
    return int(text)


@dataclass(frozen=True)
class ChangeSpec:
    """How a change feed maps onto a keyed target; mirrors the usual ``apply_changes`` options."""

    keys: Sequence[str]
    sequence_by: Column | str
    apply_as_deletes: Column | str | None = None
    apply_as_truncates: Column | str | None = None
    ignore_null_updates: bool = False
    column_list: Sequence[str] | None = None
    except_column_list: Sequence[str] | None = None
    stored_as_scd_type: int | str = 1
    track_history_column_list: Sequence[str] | None = None
    track_history_except_column_list: Sequence[str] | None = None

    @property
    def scd(self) -> int:
        return scd_type(self.stored_as_scd_type)


@dataclass(frozen=True)
class ResolvedSpec:
    """A ChangeSpec checked against a source schema."""

    keys: list[str]
    stored: list[str]
    payload: list[str]
    tracked: list[str]
    scd: int
    ignore_nulls: bool
    has_truncates: bool
    maps: list[str]


def resolve(df: DataFrame, spec: ChangeSpec) -> ResolvedSpec:
    """Check the options against ``df`` and work out stored and tracked columns."""
    scd = spec.scd
    if spec.column_list is not None and spec.except_column_list is not None:
        raise ValueError("column_list and except_column_list cannot both be set")
    if spec.track_history_column_list is not None and spec.track_history_except_column_list is not None:
        raise ValueError("track_history_column_list and track_history_except_column_list cannot both be set")
    if scd == 2 and spec.apply_as_truncates is not None:
        raise ValueError("apply_as_truncates is not supported for SCD type 2 targets")
    if not spec.keys:
        raise ValueError("at least one key column is required")

    keys = resolve_names(df, spec.keys, "keys")
    if spec.column_list is not None:
        listed = resolve_names(df, spec.column_list, "column_list")
        stored = [k for k in keys if k not in listed] + listed
    elif spec.except_column_list is not None:
        dropped = set(resolve_names(df, spec.except_column_list, "except_column_list")) - set(keys)
        stored = [c for c in df.columns if c not in dropped]
    else:
        stored = list(df.columns)
    payload = [c for c in stored if c not in keys]

    seq_cols = sequence_columns(df, spec.sequence_by)
    trackable = [c for c in payload if c not in seq_cols]
    if spec.track_history_column_list is not None:
        listed = resolve_names(df, spec.track_history_column_list, "track_history_column_list")
        tracked = [c for c in trackable if c in set(listed)]
    elif spec.track_history_except_column_list is not None:
        listed = set(resolve_names(df, spec.track_history_except_column_list, "track_history_except_column_list"))
        tracked = [c for c in trackable if c not in listed]
    else:
        tracked = trackable
    return ResolvedSpec(
        keys=keys,
        stored=stored,
        payload=payload,
        tracked=tracked,
        scd=scd,
        ignore_nulls=bool(spec.ignore_null_updates),
        has_truncates=spec.apply_as_truncates is not None,
        maps=[c for c in payload if isinstance(df.schema[c].dataType, T.MapType)],
    )


def sequence_columns(df: DataFrame, sequence_by: str | Column) -> set[str]:
    """The source columns that order changes, by the table's own spelling: a name, a column or a struct of columns."""
    if isinstance(sequence_by, str):
        return set(resolve_names(df, [sequence_by], "sequence_by"))
    chosen = df.select(sequence_by.alias(SEQ)).schema[SEQ].dataType
    names = chosen.names if isinstance(chosen, T.StructType) else df.select(sequence_by).columns
    return {own for own in df.columns if own.upper() in {name.upper() for name in names}}


def prepare(df: DataFrame, spec: ChangeSpec, rs: ResolvedSpec) -> DataFrame:
    """Stored columns plus the sequence and the delete / truncate flags.

    Only the stored columns travel further, so the scan reads nothing else.
    Maps can't be compared, so they travel as sorted entries (:func:`with_maps`).
    """
    seq = _as_column(spec.sequence_by if not isinstance(spec.sequence_by, str) else q(spec.sequence_by))
    deletes = _as_column(spec.apply_as_deletes)
    truncates = _as_column(spec.apply_as_truncates)
    return df.select(
        *[F.array_sort(F.map_entries(q(c))).alias(c) if c in rs.maps else q(c) for c in rs.stored],
        F.assert_true(seq.isNotNull(), "sequence_by must not be NULL").alias("__check"),
        seq.alias(SEQ),
        (F.coalesce(deletes, F.lit(False)) if deletes is not None else F.lit(False)).alias(DEL),
        (F.coalesce(truncates, F.lit(False)) if truncates is not None else F.lit(False)).alias(TRUNC),
    ).where(F.col("__check").isNull()).drop("__check")


def with_maps(target: DataFrame, rs: ResolvedSpec) -> DataFrame:
    """The target with its map columns made maps again."""
    return target.withColumns({c: F.map_from_entries(q(c)) for c in rs.maps}) if rs.maps else target


def truncate_bound(prepared: DataFrame) -> DataFrame:
    """One row: the greatest sequence of any truncate (NULL when there is none)."""
    return prepared.where(F.col(TRUNC)).agg(F.max(SEQ).alias("__truncated_through"))


#: How a truncate bound is kept as text: of any type, and the same in every session time zone.
BOUND_FORMAT = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def bound_text(bound: Column) -> Column:
    """A sequence value as text; NULL stays NULL."""
    return F.when(bound.isNotNull(), F.to_json(F.struct(bound.alias("bound")), BOUND_FORMAT))


def bound_value(text: str | None, data_type: T.DataType) -> Column | None:
    """The sequence value that :func:`bound_text` wrote."""
    if text is None:
        return None
    return F.from_json(F.lit(text), T.StructType([T.StructField("bound", data_type)]), BOUND_FORMAT)["bound"]


# --------------------------------------------------------------------------- type 1


def _value_slot(i: int) -> str:
    return f"__v{i}"


def summarize_type1(rows: DataFrame, rs: ResolvedSpec) -> DataFrame:
    """Per-key summary of non-truncate changes, made of ``max`` aggregates only.

    Without ``ignore_null_updates`` the summary is the winning change: the
    greatest ``(sequence, is_delete, stored columns...)``. With it, each payload
    column keeps its latest non-NULL ``(sequence, value)`` and the key keeps its
    last delete and last upsert sequence. Either way two summaries merge by
    taking the same maxima again (:func:`merge_type1`).
    """
    rows = rows.where(~F.col(TRUNC))
    if not rs.ignore_nulls:
        winner = F.struct(F.col(SEQ).alias(SEQ), F.col(DEL).alias(DEL), *[q(c) for c in rs.stored])
        return rows.groupBy(*[q(k) for k in rs.keys]).agg(F.max(winner).alias(WINNER))
    upsert = ~F.col(DEL)
    return rows.groupBy(*[q(k) for k in rs.keys]).agg(
        F.max(F.when(F.col(DEL), F.col(SEQ))).alias(LAST_DEL),
        F.max(F.when(upsert, F.col(SEQ))).alias(LAST_UPSERT),
        *[
            F.max(F.when(upsert & q(c).isNotNull(), F.struct(F.col(SEQ).alias("s"), q(c).alias("v")))).alias(
                _value_slot(i)
            )
            for i, c in enumerate(rs.payload)
        ],
    )


def merge_type1(summaries: DataFrame, rs: ResolvedSpec) -> DataFrame:
    """Fold several summaries of the same keys into one (associative, idempotent)."""
    return summaries.groupBy(*[q(k) for k in rs.keys]).agg(*[F.max(part).alias(part) for part in summary_parts(rs)])


def finalize_type1(summary: DataFrame, rs: ResolvedSpec, truncated_through: Column | None = None) -> DataFrame:
    """The visible type 1 table from a summary: live keys and their stored columns."""
    live, cols = visible_type1(rs, truncated_through)
    return summary.where(live).select(*cols)


def visible_type1(rs: ResolvedSpec, truncated_through: Column | None = None) -> tuple[Column, list[Column]]:
    """Whether a summary's key is live, and its stored columns."""
    t = truncated_through
    if not rs.ignore_nulls:
        w = F.col(WINNER)
        live = ~w[DEL]
        if t is not None:
            live = live & (t.isNull() | (w[SEQ] > t))
        return live, [w[c].alias(c) for c in rs.stored]
    floor = F.col(LAST_DEL)
    if t is not None:
        floor = F.when(t.isNull(), floor).when(floor.isNull(), t).otherwise(F.greatest(floor, t))
    live = F.col(LAST_UPSERT).isNotNull() & (floor.isNull() | (F.col(LAST_UPSERT) > floor))
    cols = []
    for c in rs.stored:
        if c in rs.keys:
            cols.append(q(c))
        else:
            slot = F.col(_value_slot(rs.payload.index(c)))
            cols.append(F.when(floor.isNull() | (slot["s"] > floor), slot["v"]).alias(c))
    return live, cols


def summary_parts(rs: ResolvedSpec) -> list[str]:
    """The columns of a type 1 summary besides its keys; each merges by its maximum."""
    return [LAST_DEL, LAST_UPSERT, *[_value_slot(i) for i in range(len(rs.payload))]] if rs.ignore_nulls else [WINNER]


def summary_sequences(rs: ResolvedSpec) -> Column:
    """The sequence values that a type 1 summary's visible columns hang on, as an array."""
    if not rs.ignore_nulls:
        return F.array(F.col(WINNER)[SEQ])
    return F.array(LAST_UPSERT, *[F.col(_value_slot(i))["s"] for i in range(len(rs.payload))])


# --------------------------------------------------------------------------- type 2


def dedupe_instants(rows: DataFrame, rs: ResolvedSpec) -> DataFrame:
    """One change per key and sequence value (a mergeable aggregate, like type 1's summary).

    Output: keys, ``__seq``, ``__is_delete`` and the payload columns; a delete's
    payload is NULL. Changes cut into ranges keep their range and aren't shuffled again.
    """
    place = [F.col(c) for c in (KEY, RANGE) if c in rows.columns]
    group = [*place, F.col(SEQ), *[q(k) for k in rs.keys]]
    if not rs.ignore_nulls:
        best = F.struct(F.col(DEL).alias(DEL), *[q(c) for c in rs.payload])
        agg = rows.groupBy(*group).agg(F.max(best).alias(WINNER))
        w = F.col(WINNER)
        return agg.select(
            *place,
            *[q(k) for k in rs.keys],
            F.col(SEQ),
            w[DEL].alias(DEL),
            *[F.when(~w[DEL], w[c]).alias(c) for c in rs.payload],
        )
    agg = rows.groupBy(*group).agg(
        F.max(F.col(DEL)).alias(DEL),
        *[F.max(F.when(~F.col(DEL), q(c))).alias(c) for c in rs.payload],
    )
    return agg.select(
        *place,
        *[q(k) for k in rs.keys],
        F.col(SEQ),
        F.col(DEL),
        *[F.when(~F.col(DEL), q(c)).alias(c) for c in rs.payload],
    )


#: The range of a key's changes, rising with their sequence, that a change is walked in.
RANGE = "__range"
KEY = "__key"
#: The range of all changes of a key that isn't cut.
WHOLE = -1


def cut_into_ranges(changes: DataFrame, rs: ResolvedSpec) -> DataFrame:
    """The changes with their key and range, shuffled by both; only keys with many changes have several ranges.

    All changes in (key, sequence) order are cut into as many parts of about equal size as there are shuffle partitions.
    Only keys and sequence values are shuffled to find where the parts begin. A key is cut where a part begins within it.
    """
    keyed = changes.withColumn(KEY, F.struct(*[q(k) for k in rs.keys]))
    parts = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = keyed.select(KEY, SEQ).repartitionByRange(parts, KEY, SEQ).withColumn(RANGE, F.spark_partition_id())
    first = order.groupBy(RANGE).agg(F.min(F.struct(KEY, SEQ)).alias("first")).select("first.*")
    cuts = written(first.groupBy(F.col(KEY).alias("__cut")).agg(F.collect_list(SEQ).alias("__starts")), "ranges")
    begun = F.size(F.filter("__starts", lambda start: start <= F.col(SEQ)))
    ranged = keyed.join(F.broadcast(cuts), F.col(KEY) == F.col("__cut"), "left").withColumn(RANGE, F.coalesce(begun, F.lit(WHOLE)))
    return ranged.drop("__cut", "__starts").repartition(KEY, RANGE)


def history(instants: DataFrame, rs: ResolvedSpec) -> DataFrame:
    """Type 2 versions from deduped changes (one per key and sequence).

    Walks each key's changes in sequence order. Under ``ignore_null_updates`` a
    NULL takes the latest earlier non-NULL value since the last delete. A change
    opens a version when none is open or a tracked column differs (NULL equals
    NULL); otherwise it updates the open version in place. A delete closes it.
    Each version is reported from its latest change.

    A key with many changes is cut into ranges (:func:`cut_into_ranges`, here
    unless the changes are cut already), and no task has to walk all of it. What crosses
    the edge of a range (the value that fills NULLs, the previous change, the
    version's start, the next change) is taken from one summary row per range
    of such a key. The summaries are made from the same columns as the
    versions, so that Spark shuffles the changes once for both.
    """
    df = instants if RANGE in instants.columns else cut_into_ranges(instants, rs)
    by_sequence = Window.partitionBy(KEY, RANGE).orderBy(SEQ)
    so_far = by_sequence.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_range = Window.partitionBy(KEY).orderBy(RANGE)
    earlier_ranges = by_range.rowsBetween(Window.unboundedPreceding, -1)
    if rs.ignore_nulls:
        df = _fill_nulls(df, rs, so_far, earlier_ranges)

    tracked = F.struct(*[q(c) for c in rs.tracked]) if rs.tracked else F.lit(0)
    change = F.struct(F.col(SEQ).alias("seq"), F.col(DEL).alias("deletes"), tracked.alias("tracked"),
                      F.struct(*[q(c) for c in rs.stored]).alias("stored"))
    df = df.withColumn("__change", change).withColumn("__before", F.lag("__change").over(by_sequence))
    df = df.withColumn("__opens", F.when(F.col("__before").isNotNull(), _opens(F.col("__change"), F.col("__before"))))

    edges = df.groupBy(KEY, RANGE).agg(
        F.min("__change").alias("__first"), F.max("__change").alias("__last"),
        F.max(F.when(F.col("__opens"), F.col(SEQ))).alias("__opened"), F.max(RANGE).alias("__cut")).where(F.col("__cut") != WHOLE)
    edges = edges.withColumn("__first_opens", _opens(F.col("__first"), F.lag("__last").over(by_range)))
    opened = F.coalesce("__opened", F.when(F.col("__first_opens"), F.col("__first.seq")))
    edges = edges.select(
        KEY, RANGE, "__first_opens",
        F.max(opened).over(earlier_ranges).alias("__open_since"),
        F.lead(F.struct(F.col("__first.seq").alias("seq"), _ends_version("__first_opens", "__first.deletes").alias("ends"))).over(by_range).alias("__after"))

    df = df.join(edges, [KEY, RANGE], "left").withColumn("__opens", F.coalesce("__opens", "__first_opens", ~F.col(DEL)))
    following = F.lead(F.struct(F.col(SEQ).alias("seq"), _ends_version("__opens", DEL).alias("ends"))).over(by_sequence)
    versions = df.select(
        *[q(c) for c in rs.stored], DEL,
        F.coalesce(F.max(F.when(F.col("__opens"), F.col(SEQ))).over(so_far), "__open_since").alias(VALID_FROM),
        F.coalesce(following, "__after").alias("__next"))
    latest = ~F.col(DEL) & F.coalesce("__next.ends", F.lit(True))
    return versions.where(latest).select(*[q(c) for c in rs.stored], VALID_FROM, F.col("__next.seq").alias(VALID_TO))


def _opens(change: Column, before: Column) -> Column:
    """Whether a change opens a version, given the key's change before it (NULL if none)."""
    return ~change["deletes"] & (before.isNull() | before["deletes"] | ~change["tracked"].eqNullSafe(before["tracked"]))


def _ends_version(opens: str, deletes: str) -> Column:
    """Whether a change ends the version open before it."""
    return F.col(opens) | F.col(deletes)


def _fill_nulls(df: DataFrame, rs: ResolvedSpec, so_far: WindowSpec, earlier_ranges: WindowSpec) -> DataFrame:
    """Each NULL of the payload replaced by the key's latest earlier value since its last delete.

    A value travels in a struct, so that the NULL a delete leaves is told apart
    from a column that an update didn't mention.
    """
    slots = {c: f"__fill{i}" for i, c in enumerate(rs.payload)}
    known = [F.when(F.col(DEL) | q(c).isNotNull(), F.struct(q(c).alias("value"))).alias(slot) for c, slot in slots.items()]
    df = df.select("*", *known)
    df = df.withColumns({slot: F.last(slot, ignorenulls=True).over(so_far) for slot in slots.values()})
    at_end = df.groupBy(KEY, RANGE).agg(F.max_by(F.struct(*slots.values()), SEQ).alias("__end"))
    carried = at_end.select(
        KEY, RANGE, *[F.last(F.col("__end")[slot], ignorenulls=True).over(earlier_ranges).alias(f"{slot}_before") for slot in slots.values()])
    filled = {c: F.coalesce(slot, f"{slot}_before")["value"] for c, slot in slots.items()}
    return df.join(carried, [KEY, RANGE]).select(KEY, RANGE, *[q(k) for k in rs.keys], SEQ, DEL, *[v.alias(c) for c, v in filled.items()])


# --------------------------------------------------------------------------- batch entry point


def apply_changes(source: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The target built from scratch from every change in ``source``."""
    rs = resolve(source, spec)
    rows = prepare(source, spec, rs)
    if rs.scd == 1:
        text = None
        if rs.has_truncates:
            text = truncate_bound(rows).select(bound_text(F.col("__truncated_through"))).first()[0]
        return with_maps(finalize_type1(summarize_type1(rows, rs), rs, bound_value(text, rows.schema[SEQ].dataType)), rs)
    return with_maps(history(dedupe_instants(cut_into_ranges(rows, rs), rs), rs), rs)
