"""Parquet tables in the session catalog, their layouts and the views over them.

A table is a Parquet folder registered in the catalog under
``<schema>.<name>``. Layout helpers decide how rows are spread over files:

* partitioned tables get one folder per value of the partition columns, so a
  filter on them reads only matching folders;
* clustered tables are range-partitioned and sorted by the cluster columns on
  every write, so each file covers a narrow key range and Parquet min/max
  statistics let key lookups skip most files;
* interleaved tables do the same for several columns at once, so that a lookup
  on any one of them skips files, not only one on the first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_name(schema: str, logical: str, run_id: str | None = "") -> str:
    """``<schema>.<logical>[_<run id>]``: one set of tables per pipeline run id."""
    return f"{schema}.{logical}_{run_id}" if run_id else f"{schema}.{logical}"


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`{where}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType | str,
    location: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_cols: Sequence[str] | None = None,
    replace: bool = False,
) -> None:
    """Declare an empty Parquet table with a fixed schema before anything is written to it."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {quote(name)}")
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
    text = f" COMMENT '{comment.replace(chr(39), chr(92) + chr(39))}'" if comment else ""
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({ddl}) USING parquet{parts} LOCATION '{location}'{text}{props}")


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Name an existing Parquet folder in the catalog; nothing is copied."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} USING parquet LOCATION '{location}'")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, matched by name (ignoring case) and cast to its types."""
    by_upper = {c.upper(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_upper.get(f.name.upper())
        if src is None:
            raise ValueError(f"column {f.name!r} of the target is missing from the input {df.columns}")
        cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def clustered(df: DataFrame, cluster_by: Sequence[str], partition_cols: Sequence[str] | None = None) -> DataFrame:
    """Range-partition and sort by the cluster columns, so every file covers a narrow key range.

    Rows with equal cluster columns are told apart by a hash of the row, so a
    key that holds many rows is spread over several files.
    """
    cols = [F.col(f"`{c}`") for c in cluster_by]
    hashed = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    return df.repartitionByRange(*cols, F.xxhash64(*hashed)).sortWithinPartitions(*[F.col(f"`{c}`") for c in partition_cols or []], *cols)


def interleaved(df: DataFrame, columns: Sequence[str], bits: int = 6) -> DataFrame:
    """Range-partition and sort by the interleaved bits of several columns of numbers, dates or times.

    Each value is replaced by how many of its column's 2**bits - 1 quantiles lie below it, so columns of any range
    and skew count alike; NULL goes first. Rows with equal bits are told apart by a hash, as in :func:`clustered`.
    """
    if not 1 <= len(columns) * bits <= 63:
        raise ValueError("the columns' bits must fit a 64-bit number")
    numbers = {c: _as_number(df, c) for c in columns}
    shares = [i / 2**bits for i in range(1, 2**bits)]
    bounds = df.agg(*[F.percentile_approx(number, shares).alias(str(i)) for i, number in enumerate(numbers.values())]).first()
    key = F.lit(0).cast("long")
    for place, (number, cuts) in enumerate(zip(numbers.values(), bounds)):
        rank = _how_many_below(number, cuts or [])
        for bit in range(bits):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(columns) + len(columns) - 1 - place))
    return clustered(df.withColumn("__interleaved", key), ["__interleaved"]).drop("__interleaved")


def _how_many_below(number: Column, cuts: Sequence[float]) -> Column:
    return F.size(F.filter(F.lit(list(cuts)).cast("array<double>"), lambda cut: F.coalesce(cut < number, F.lit(False)))).cast("long")


def _as_number(df: DataFrame, name: str) -> Column:
    kind, column = df.schema[name].dataType, F.col(f"`{name}`")
    if isinstance(kind, T.DateType):
        return F.unix_date(column).cast("double")
    return column.cast("double")


def write_table(
    df: DataFrame,
    name: str,
    mode: str = "append",
    partition_cols: Sequence[str] | None = None,
    cluster_by: Sequence[str] | None = None,
    location: str | None = None,
) -> None:
    """Write ``df`` to the named Parquet table, with its partition and cluster layout."""
    if cluster_by:
        df = clustered(df, cluster_by, partition_cols)
    elif partition_cols:
        df = df.hint("rebalance", *partition_cols)  # a folder's rows together, a large folder's in several tasks
    writer = df.write.mode(mode).format("parquet")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def insert_into(df: DataFrame, name: str, cluster_by: Sequence[str] | None = None, overwrite: bool = False) -> None:
    """Append (or overwrite) rows of an existing table, matching columns by name."""
    spark = df.sparkSession
    target = spark.table(quote(name)).schema
    parts = [c for c in _partition_columns(spark, name)]
    data_cols = [f for f in target.fields if f.name not in parts]
    ordered = conform(df, T.StructType(data_cols + [target[p] for p in parts]))
    if cluster_by:
        ordered = clustered(ordered, cluster_by, parts)
    ordered.write.insertInto(quote(name), overwrite=overwrite)


def _partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing it; works for batch and streaming DataFrames."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name) if not df.isStreaming else df


def row_filter_view(spark: SparkSession, table: str, view: str, predicate: str) -> DataFrame:
    """A view showing readers only the table's rows where ``predicate`` is true.

    Every row stays stored; rows where the predicate is false or NULL are hidden.
    """
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{view}` AS SELECT * FROM {quote(table)} WHERE coalesce(({predicate}), false)")
    return spark.table(view)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A table's current contents in batch."""
    return spark.table(quote(name))


def read_table_stream(spark: SparkSession, name: str) -> DataFrame:
    """The rows appended to a table, as a stream."""
    return spark.readStream.table(quote(name))
