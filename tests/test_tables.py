"""Table diffs and layouts."""

from __future__ import annotations

from pyspark.sql import functions as F
from ridgeline.tables.catalog import clustered, interleaved, named_view


def test_a_busy_cluster_key_is_spread_over_files(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        rows = spark.range(8000).select(F.lit(None).cast("int").alias("key"), "id")
        assert clustered(rows, ["key"]).groupBy(F.spark_partition_id()).count().where("count < 3000").count() > 3
    finally:
        spark.conf.set(name, before)


def test_interleaved_tables_skip_files_for_each_column(spark, tmp_path):
    rows = spark.range(40_000).select(
        (F.col("id") % 211).cast("int").alias("zone"), F.element_at(F.array(*map(F.lit, (1, 2, 6, None))), (F.xxhash64("id") % 4 + 4).cast("int") % 4 + 1).alias("vendor"),
        F.timestamp_seconds(F.xxhash64("id", F.lit(1)) % 1_000_000).alias("at"))
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before, partitions = spark.conf.get(name), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(name, "false")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        interleaved(rows, ["zone", "vendor", "at"]).write.parquet(str(tmp_path / "rides"))
    finally:
        spark.conf.set(name, before)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    stored = spark.read.parquet(str(tmp_path / "rides"))
    assert stored.exceptAll(rows).count() == 0 and stored.count() == 40_000
    for column, value in (("zone", F.lit(100)), ("vendor", F.lit(6)), ("at", F.timestamp_seconds(F.lit(500_000)))):
        ranges = stored.groupBy(F.input_file_name()).agg(F.min(column).alias("low"), F.max(column).alias("high"))
        assert ranges.where(value.between(F.col("low"), F.col("high"))).count() <= 20, column


def test_a_named_view_shows_the_rows_of_its_query(spark):
    assert [row.id for row in named_view(spark.range(5).where("id > 2"), "last_numbers").orderBy("id").collect()] == [3, 4]
    assert spark.table("last_numbers").count() == 2
