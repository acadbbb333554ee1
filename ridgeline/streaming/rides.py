"""Streams over the bronze table: silver appends, quality gates and current-state upserts.

Each function starts a triggered Structured Streaming query that processes
everything appended since its checkpoint and stops (``availableNow``), the way
a scheduled run does. Restarting from the same checkpoint neither loses nor
repeats rows.

Sinks written from ``foreachBatch`` write each micro-batch into its own
``batch_id=<n>`` folder with overwrite, so a retried batch replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators import quality
from ridgeline.plans.rides import silver_rides
from ridgeline.streaming.change_feed import ChangeTarget


def read_appends(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows appended to a Parquet table, a folder or a single file, as a stream.

    Spark takes a plain path for a folder, and a pattern for either.
    """
    return spark.readStream.schema(schema).parquet(f"{table}*")


def run_to_completion(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_silver(stream: DataFrame, silver_path: str, checkpoint: str) -> None:
    """Append silver rows for every new bronze row to a Parquet file sink, then stop."""
    run_to_completion(
        silver_rides(stream)
        .writeStream.format("parquet")
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


class QualityGate:
    """Silver written micro-batch by micro-batch under warn and drop rules, with per-batch counts.

    Rows are counted before dropping, in the pass that writes them; counts land in
    ``<root>/metrics/batch_id=<n>`` and the kept rows in ``<root>/silver/batch_id=<n>``.
    """

    def __init__(self, spark: SparkSession, root: str, warn: Mapping[str, str] | None = None,
                 drop: Mapping[str, str] | None = None, fail: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rules = {"warn": dict(warn or {}), "drop": dict(drop or {}), "fail": dict(fail or {})}

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        quality.refuse_violations(batch, self.rules["fail"])
        counted = quality.CountedRules(self.rules)
        kept = quality.expect_or_drop(counted.watch(batch), self.rules["drop"])
        kept.write.mode("overwrite").parquet(f"{self.root}/silver/batch_id={batch_id}")
        counts = self.spark.createDataFrame(counted.counts(), quality.COUNTS_SCHEMA)
        counts.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/metrics/batch_id={batch_id}")

    def run(self, stream: DataFrame) -> None:
        run_to_completion(
            silver_rides(stream)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.root}/checkpoints/quality_gate")
            .trigger(availableNow=True)
            .start()
        )

    def totals(self) -> DataFrame:
        """Per rule: severity and passes and failures summed over every batch."""
        try:
            metrics = self.spark.read.parquet(f"{self.root}/metrics")
        except AnalysisException:
            return self.spark.createDataFrame([], "rule string, severity string, passed bigint, failed bigint")
        return metrics.groupBy("rule", "severity").agg(
            F.sum("passed").cast("long").alias("passed"), F.sum("failed").cast("long").alias("failed")
        )

    def silver(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/silver").drop("batch_id")


def stream_into_target(stream: DataFrame, target: ChangeTarget, checkpoint: str) -> None:
    """Upsert each micro-batch into a keyed target, then stop."""
    run_to_completion(
        stream.writeStream.foreachBatch(target.apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
