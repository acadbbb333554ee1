"""Landing folders of JSON ride files, and what a load sees of them.

A landing folder holds JSON-lines files under ``<partition>=<value>/`` folders.
A *file version* is a path plus its modification time: rewriting a file
creates a new version. Two sources describe a landing folder:

* :class:`FolderLanding` lists real files (path, time) with the ``binaryFile``
  source, whose file contents are never read for the listing, and reads their
  lines as text;
* :class:`ArchivedLanding` works from an archive table with one row per line
  of every file version ever landed (``file_path, file_modified, landed_run,
  line_no, line``). ``as_of(run)`` shows the folder as the listing of that
  scheduled run saw it: the newest version of each path landed by then.

Both yield lines as ``file_path, file_modified, line`` plus ``_file_name``; the
parser turns them into typed ride rows with the folder value as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.audit import file_name_from_path
from ridgeline.functions.json_fields import json_text_map, rescued_data, ride_fields
from ridgeline.functions.rides import PARTITION_COLUMN, RIDE_FIELDS

VERSION_KEY = ["file_path", "file_modified"]


def folder_value(path: Column, partition_column: str = PARTITION_COLUMN) -> Column:
    """The ``<partition_column>=<value>`` folder value in a path, as text (never inferred as a date)."""
    raw = F.regexp_extract(path, rf"(?:^|/){partition_column}=([^/]*)/", 1)
    return F.when(raw != "", F.try_url_decode(F.regexp_replace(raw, r"\+", "%2B"))).alias(partition_column)


class LandingSource:
    """What a load can see: the visible file versions and their lines."""

    def versions(self) -> DataFrame:
        """Visible file versions: ``file_path, file_modified`` (and ``landed_run`` when known)."""
        raise NotImplementedError

    def lines(self, versions: DataFrame) -> DataFrame:
        """Lines of the given versions: ``file_path, file_modified, _file_name, line``."""
        raise NotImplementedError


class FolderLanding(LandingSource):
    """A landing folder of real files."""

    def __init__(self, spark: SparkSession, root: str, glob: str = "*.json"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.glob = glob

    def _files(self, kind: str) -> DataFrame:
        files = self.spark.read.format(kind).option("pathGlobFilter", self.glob).option("recursiveFileLookup", "true")
        return files.load(self.root).withColumns(
            {"file_path": F.col("_metadata.file_path"), "file_modified": F.col("_metadata.file_modification_time")})

    def versions(self) -> DataFrame:
        return self._files("binaryFile").select(*VERSION_KEY)

    def lines(self, versions: DataFrame) -> DataFrame:
        """The lines of files that still are the given versions.

        A file rewritten since it was listed gives no lines; its new version
        belongs to the next load. Only files modified in the span of the given
        versions are opened, and no list of files passes through the driver.
        """
        first, last = versions.agg(F.min("file_modified"), F.max("file_modified")).first()
        text = self._files("text").where(F.col("_metadata.file_modification_time").between(F.lit(first), F.lit(last)))
        lines = text.select(
            *VERSION_KEY, F.col("_metadata.file_name").alias("_file_name"), F.regexp_replace("value", "\r$", "").alias("line"))
        return lines.join(versions.select(*VERSION_KEY), VERSION_KEY, "left_semi")


class ArchivedLanding(LandingSource):
    """A landing folder replayed from an archive of every landed file version."""

    def __init__(self, archive: DataFrame, run: int | None = None):
        self.archive = archive
        self.run = run

    def as_of(self, run: int | None) -> ArchivedLanding:
        return ArchivedLanding(self.archive, run)

    def all_versions(self) -> DataFrame:
        """Every version ever landed, with the first run whose listing saw it."""
        return self.archive.groupBy(*VERSION_KEY).agg(F.min("landed_run").alias("landed_run"))

    def versions(self) -> DataFrame:
        versions = self.all_versions()
        if self.run is not None:
            versions = versions.where(F.col("landed_run") <= self.run)
        newest = Window.partitionBy("file_path").orderBy(F.col("file_modified").desc())
        return versions.withColumn("__n", F.row_number().over(newest)).where("__n = 1").drop("__n")

    def lines(self, versions: DataFrame) -> DataFrame:
        chosen = versions.select(*VERSION_KEY)
        return self.archive.join(chosen, VERSION_KEY, "left_semi").select(
            "file_path", "file_modified", file_name_from_path(F.col("file_path")), "line"
        )


def parse_ride_lines(lines: DataFrame, rescued: bool = False, partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """Typed ride rows from landed lines: one row per non-empty line, repeats kept.

    Output: the folder value, the 18 ride fields, ``_file_name``, the source
    version (``file_path``, ``file_modified``) and, with ``rescued``,
    ``_rescued_data``. A bad line never fails the job. Each line is parsed
    once; the typed fields are computed once and reused by the rescue check.
    """
    keep = [F.col("_file_name"), F.col("file_path"), F.col("file_modified")]
    parsed = lines.where(F.col("line") != "").select(
        *keep, F.col("line"), json_text_map(F.col("line")).alias("__values")
    )
    values = F.col("__values")
    typed = parsed.select(
        folder_value(F.col("file_path"), partition_column), *ride_fields(values), *keep, "line", "__values"
    )
    out = [partition_column, *[name for name, _ in RIDE_FIELDS], "_file_name", "file_path", "file_modified"]
    if not rescued:
        return typed.select(*out)
    fields = {name: F.col(name) for name, _ in RIDE_FIELDS}
    return typed.select(*out, rescued_data(F.col("line"), values, fields))


# --------------------------------------------------------------------------- schema inference

# JSON value types of a key, merged into one column type: any text wins, numbers
# with booleans give text, a fraction or exponent anywhere gives double.
_MERGED_TYPE = """
CASE
  WHEN has_string OR has_other OR (has_bool AND (has_int OR has_frac)) THEN 'string'
  WHEN has_frac THEN 'double'
  WHEN has_int THEN 'bigint'
  WHEN has_bool THEN 'boolean'
  ELSE 'void'
END
"""


def infer_schema(lines: DataFrame, partition_column: str = PARTITION_COLUMN) -> DataFrame:
    """Columns and types of JSON-object lines: ``column_name, data_type``, one row per key.

    Keys are spelled exactly. Lines that are not JSON objects add nothing. The
    folder column is added as ``string``; a key with nulls alone is one too.
    """
    spark = lines.sparkSession
    typed = key_types(lines).withColumn("data_type", F.when(F.col("data_type") == "void", "string").otherwise(F.col("data_type")))
    folder = spark.createDataFrame([(partition_column, "string")], "column_name string, data_type string")
    return typed.where(F.col("column_name") != partition_column).unionByName(folder)


def key_types(lines: DataFrame) -> DataFrame:
    """``column_name`` and ``data_type`` of every key; ``void`` if all its values are null.

    Each line's keys are exploded with their JSON type and merged per key with a map-side partial aggregation.
    """
    spark = lines.sparkSession
    view = f"__infer_{abs(hash(lines.semanticHash()))}"
    lines.where(F.col("line") != "").select(F.try_parse_json("line").alias("v")).createOrReplaceTempView(view)
    per_key = spark.sql(f"""
        SELECT e.key AS column_name, schema_of_variant(e.value) AS t
        FROM {view}, LATERAL variant_explode(v) AS e
        WHERE v IS NOT NULL AND schema_of_variant(v) LIKE 'OBJECT%'
    """)
    merged = per_key.groupBy("column_name").agg(
        F.max(F.col("t") == "STRING").alias("has_string"),
        F.max(F.col("t").isin("BIGINT", "INT", "SMALLINT", "TINYINT")).alias("has_int"),
        F.max(F.col("t").startswith("DECIMAL") | (F.col("t").isin("DOUBLE", "FLOAT"))).alias("has_frac"),
        F.max(F.col("t") == "BOOLEAN").alias("has_bool"),
        F.max(
            ~F.col("t").isin("STRING", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "BOOLEAN", "VOID")
            & ~F.col("t").startswith("DECIMAL")
        ).alias("has_other"),
    )
    return merged.select("column_name", F.expr(_MERGED_TYPE).alias("data_type"))


def wider_type(a: str, b: str) -> str:
    """The type that holds the values of both; text holds any."""
    if a == b or b == "void":
        return a
    return b if a == "void" else "double" if {a, b} == {"bigint", "double"} else "string"
