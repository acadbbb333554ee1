"""Counting what is in force over time, from rows with a start and an end.

Each interval becomes a +1 where it starts and a -1 where it ends. Added up per
group and point first, and then as a running total, they tell how many are in
force at any point. No interval is compared with any point, so the work grows
with the number of intervals, however long they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_count_in_force(points: DataFrame, intervals: DataFrame, by: str, at: str, start: Column, end: Column, name: str) -> DataFrame:
    """Adds to each row of ``points`` how many ``intervals`` of its group are in force there.

    ``by`` is the group's column in both frames, null being one group, and ``at`` the
    place of a point; ``points`` has at most one row for each of both. An interval is in force from
    ``start``, inclusive, to ``end``, exclusive, or on without end if that is null; one without a start counts from the beginning.
    """
    own = F.struct(*[c for c in points.columns if c not in (by, at)])
    place = points.schema[at].dataType
    starts = intervals.select(by, start.cast(place).alias(at), F.lit(1).alias("change"))
    ends = intervals.where(end.isNotNull()).select(by, end.cast(place).alias(at), F.lit(-1).alias("change"))
    steps = starts.unionByName(ends).groupBy(by, at).agg(F.sum("change").alias("change"))
    rows = steps.withColumn("point", F.lit(None).cast(points.select(own).schema[0].dataType)).withColumn("is_point", F.lit(False))
    rows = rows.unionByName(points.select(by, at, F.lit(0).cast("bigint").alias("change"), own.alias("point"), F.lit(True).alias("is_point")))
    until = Window.partitionBy(by).orderBy(F.col(at).asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(name, F.sum("change").over(until)).where("is_point").select(at, by, "point.*", name)
