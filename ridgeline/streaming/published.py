"""What each delivery changed in a type 1 target, published as a table that others can stream.

A batch may hold several deliveries. A target's state is made of maxima, so a
key's state after each delivery is a running maximum over the batch's summaries
by key and delivery, starting from the state before the batch. Keys that a batch
doesn't touch are left out, unless a truncate clears something of theirs: each
value is cleared by one delivery at most, which gives that key one more row.

A batch's changes are first written to an outbox, then the target commits the
batch, then a triggered stream moves the outbox to the named table. The outbox
of a batch that stopped before its commit is overwritten when the batch is
redone; one that stopped later is only moved. The table's file sink and
checkpoint see to it that nothing is published twice. Changes that are delivered
again alter nothing, so they publish nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators import changes as C
from ridgeline.operators.changes import q
from ridgeline.streaming.change_feed import ChangeTarget
from ridgeline.tables.catalog import create_table, quote
from ridgeline.workspace import written

STEP = "__step"


class PublishedTarget:
    """A type 1 target whose row changes go to ``table``, told apart by the feed's ``delivery`` column.

    Deliveries come in ascending order; a later batch may repeat earlier ones.
    """

    def __init__(self, target: ChangeTarget, table: str, delivery: str):
        if target.spec.scd != 1:
            raise ValueError("only the changes of type 1 targets can be published")
        self.target = target
        self.table = table
        self.delivery = delivery

    @property
    def outbox(self) -> str:
        return f"{self.target.root}/outbox"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch of deliveries and publish what it changed; fits ``DataStreamWriter.foreachBatch``."""
        if not self.target.is_committed(batch_id):
            self.row_changes(batch).write.mode("overwrite").parquet(f"{self.outbox}/batch={int(batch_id)}")
            self.target.apply_batch(batch, batch_id)
        self.publish()

    def publish(self) -> None:
        """Move what the outbox holds beyond the last publication to the table."""
        spark, root = self.target.spark, self.target.root
        schema = T.StructType([f for f in spark.read.parquet(self.outbox).schema if f.name != "batch"])
        create_table(spark, self.table, schema, f"{root}/published")
        stream = spark.readStream.schema(schema).parquet(f"{self.outbox}/batch=*")
        moved = stream.writeStream.format("parquet").option("path", f"{root}/published").option("checkpointLocation", f"{root}/checkpoints/published")
        moved.trigger(availableNow=True).start().awaitTermination()
        spark.catalog.refreshTable(quote(self.table))

    def row_changes(self, batch: DataFrame) -> DataFrame:
        """The delivery, ``change_type`` (insert, update or delete) and the row after it, or the row that was deleted."""
        rs = self.target.bind(batch)._rs
        by_step = replace(rs, keys=[*rs.keys, STEP])
        rows = C.prepare(batch.withColumn(STEP, q(self.delivery)), self.target.spec, replace(by_step, stored=[*rs.stored, STEP]))
        before = C.bound_value(self.target.latest()[1], rows.schema[C.SEQ].dataType)
        before = F.lit(None).cast(rows.schema[C.SEQ].dataType) if before is None else before
        bounds = truncate_bounds(rows, before)

        parts = C.summary_parts(rs)
        fresh = written(C.summarize_type1(rows, by_step), "delivered").select(*map(q, rs.keys), STEP, *parts)
        prior = self.target._state()
        known = fresh if prior is None else fresh.unionByName(prior.withColumn(STEP, F.lit(None).cast(fresh.schema[STEP].dataType)))
        if rs.has_truncates:
            fresh = fresh.unionByName(cleared(known, bounds, rs), allowMissingColumns=True)
        touched = written(C.merge_type1(fresh, by_step), "touched")
        if prior is not None:
            key = F.struct(*map(q, rs.keys))
            held = known.where(F.col(STEP).isNull()).withColumn("__held", key)
            touched = touched.unionByName(held.join(touched.select(key.alias("__held")).distinct(), "__held", "left_semi").drop("__held"))

        in_order = Window.partitionBy(*map(q, rs.keys)).orderBy(F.col(STEP).asc_nulls_first())
        so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        bounded = touched.join(bounds.select(STEP, "__bound"), STEP, "left").withColumn("__bound", F.coalesce("__bound", before))
        states = bounded.select(*map(q, rs.keys), STEP, "__bound", *[F.max(part).over(so_far).alias(part) for part in parts])
        live, columns = C.visible_type1(rs, F.col("__bound"))
        states = states.select(*map(q, rs.keys), STEP, F.when(live, F.struct(*columns)).alias("__after"))
        states = states.withColumn("__before", F.lag("__after").over(in_order))
        changed = states.where(F.col(STEP).isNotNull() & ~F.col("__after").eqNullSafe(F.col("__before")))
        kind = F.when(F.col("__before").isNull(), "insert").when(F.col("__after").isNull(), "delete").otherwise("update")
        shown = changed.select(F.col(STEP).alias(self.delivery), kind.alias("change_type"), F.coalesce("__after", "__before").alias("__row"))
        return C.with_maps(shown.select(self.delivery, "change_type", "__row.*"), rs)


def truncate_bounds(rows: DataFrame, before: Column) -> DataFrame:
    """For each delivery of the batch, the greatest truncate sequence up to the one before it and up to itself."""
    steps = rows.groupBy(STEP).agg(F.max(F.when(F.col(C.TRUNC), F.col(C.SEQ))).alias("__reset"))
    upto = Window.orderBy(STEP).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each delivery
    bounds = steps.withColumn("__reset", F.max("__reset").over(upto)).withColumn("__bound", F.array_max(F.array("__reset", before)))
    return written(bounds.select(STEP, "__bound", F.coalesce(F.lag("__bound").over(Window.orderBy(STEP)), before).alias("__bound_before")), "bounds")


def cleared(summaries: DataFrame, bounds: DataFrame, rs: C.ResolvedSpec) -> DataFrame:
    """The keys and later deliveries whose truncates clear something of these summaries.

    Truncate bounds only rise, so each sequence value lies between those of one delivery and the one before. What is
    broadcast has at most one row for each delivery of a batch.
    """
    resets = bounds.where(~F.col("__bound").eqNullSafe(F.col("__bound_before"))).withColumnRenamed(STEP, "__clears")
    held = summaries.select(*map(q, rs.keys), STEP, F.explode(F.array_distinct(C.summary_sequences(rs))).alias("__held"))
    passed = (F.col("__held") <= F.col("__bound")) & (F.col("__bound_before").isNull() | (F.col("__held") > F.col("__bound_before")))
    later = F.col(STEP).isNull() | (F.col(STEP) < F.col("__clears"))
    return held.join(F.broadcast(resets), passed & later).select(*map(q, rs.keys), F.col("__clears").alias(STEP)).distinct()
