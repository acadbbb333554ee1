"""Values far from what their group usually has, which rules on single rows can't see.

Quartiles are exact. Equal values of a group are counted before the shuffle, so
a group's window holds a row for each of its different values, not for each of
its rows, and can spill.

Most rows lie within the limits of a busy group. The limits of busy groups are
few at any number of rows, so they go to every task and drop such rows where
they are read. Only what is left is shuffled to meet the limits of all groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.workspace import written

#: A group is busy if it holds one of this many rows, or more. So there are never more busy groups than this.
BUSY_GROUPS = 100_000


def quartile_limits(rows: DataFrame, group: Sequence[str], value: str, reach: float = 1.5) -> DataFrame:
    """``low_limit`` and ``high_limit`` of each ``group``, ``reach`` times the span of the quartiles beyond them, and its ``size``.

    A quartile is the smallest value that at least that share of the group's values don't exceed.
    """
    key = F.struct(*group).alias("group")
    counts = rows.groupBy(key, F.col(value).cast("double").alias("value")).agg(F.count("*").alias("n"))
    upto = Window.partitionBy("group").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("upto", F.sum("n").over(upto)).withColumn("all", F.sum("n").over(Window.partitionBy("group")))
    quartiles = ranked.groupBy("group").agg(*[
        F.min(F.when(4 * F.col("upto") >= quarters * F.col("all"), F.col("value"))).alias(name) for quarters, name in ((1, "q1"), (3, "q3"))],
        F.sum("n").alias("size"))
    span = F.lit(reach) * (F.col("q3") - F.col("q1"))
    return quartiles.select("group", (F.col("q1") - span).alias("low_limit"), (F.col("q3") + span).alias("high_limit"), "size")


def outliers(rows: DataFrame, group: Sequence[str], value: str, reach: float = 1.5) -> DataFrame:
    """The rows whose ``value`` lies outside their group's limits, with the limits; NULL, NaN and infinities don't count."""
    number = F.col(value).cast("double")
    finite = rows.where(number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf")))
    limits = written(quartile_limits(finite, group, value, reach), "limits")
    busy = limits.where(F.col("size") * BUSY_GROUPS >= (limits.agg(F.sum("size")).first()[0] or 0))
    same = F.struct(*group) == F.col("group")
    unusual = finite.join(F.broadcast(busy), same & number.between(F.col("low_limit"), F.col("high_limit")), "left_anti")
    judged = unusual.join(limits.drop("size"), same).drop("group")
    return judged.where((number < F.col("low_limit")) | (number > F.col("high_limit")))
