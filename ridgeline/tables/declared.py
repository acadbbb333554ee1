"""A target declared up front: schema, layout, row filter and expectations.

The table is created empty with its schema, comment and properties before
anything is written. Each append then:

1. matches the input's columns to the schema by name and casts them;
2. counts passes and failures of every rule in one aggregation over the rule
   columns, records the counts, and refuses the append if a fail rule is
   violated, before any row is written;
3. drops rows failing a drop rule;
4. writes the rest range-partitioned and sorted by the cluster columns,
   into one folder per partition value.

Readers go through a view that applies the row filter; hidden rows stay stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators import quality
from ridgeline.tables import catalog


@dataclass
class DeclaredTable:
    name: str
    location: str
    schema: str
    comment: str | None = None
    table_properties: Mapping[str, str] | None = None
    spark_conf: Mapping[str, str] | None = None
    partition_cols: Sequence[str] | None = None
    cluster_by: Sequence[str] | None = None
    row_filter: str | None = None
    expect_all: Mapping[str, str] | None = None
    expect_all_or_drop: Mapping[str, str] | None = None
    expect_all_or_fail: Mapping[str, str] | None = None
    _batches: int = field(default=0, init=False)

    @property
    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(self.schema)

    @property
    def rules(self) -> dict[str, dict[str, str]]:
        return {
            "warn": dict(self.expect_all or {}),
            "drop": dict(self.expect_all_or_drop or {}),
            "fail": dict(self.expect_all_or_fail or {}),
        }

    @property
    def metrics_location(self) -> str:
        return f"{self.location}_expectations"

    def create(self, spark: SparkSession) -> None:
        """Create the empty table; partition columns go last in storage, as Spark lays them out."""
        fields = self.struct.fields
        parts = list(self.partition_cols or [])
        ordered = T.StructType([f for f in fields if f.name not in parts] + [f for f in fields if f.name in parts])
        catalog.create_table(
            spark, self.name, ordered, self.location, self.comment, self.table_properties, parts, replace=False
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows under the declared rules; returns the per-rule counts of this append."""
        spark = df.sparkSession
        saved = {k: spark.conf.get(k, None) for k in (self.spark_conf or {})}
        for k, v in (self.spark_conf or {}).items():
            spark.conf.set(k, v)
        try:
            rows = catalog.conform(df, self.struct)
            counts = quality.rule_counts(rows, self.rules)
            counted = counts.collect()
            quality.check_fail_rules(counted, self.rules["fail"])
            kept = quality.expect_or_drop(rows, self.rules["drop"])
            parts = list(self.partition_cols or [])
            cluster = list(self.cluster_by or [])
            if cluster:
                kept = catalog.clustered(kept, cluster, parts)
            table_cols = [c.name for c in spark.table(catalog.quote(self.name)).schema.fields]
            kept.select(*table_cols).write.insertInto(catalog.quote(self.name))
            batch = self._batches
            self._batches += 1
            recorded = spark.createDataFrame(counted, counts.schema).withColumn("append", F.lit(batch))
            recorded.coalesce(1).write.mode("append").parquet(self.metrics_location)
            return recorded
        finally:
            for k, v in saved.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)

    def read(self, spark: SparkSession) -> DataFrame:
        """What a reader sees: the stored rows passing the row filter."""
        if not self.row_filter:
            return spark.table(catalog.quote(self.name)).select(*self.struct.fieldNames())
        view = self.name.replace(".", "_") + "_visible"
        return catalog.row_filter_view(spark, self.name, view, self.row_filter).select(*self.struct.fieldNames())

    def expectation_counts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.metrics_location)
