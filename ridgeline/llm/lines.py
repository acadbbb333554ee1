"""Drops lines that many documents share, with an index of sorted runs.

A line's key is the line without white space at its ends and with A-Z
lower-cased; documents are told apart by row. The index keeps, for each key's
hash, the number of documents that hold it. A batch of documents is counted
once, anti-joined with the keys that a run already shows to be shared, and added
as a run sorted by hash: common lines, which every batch brings again, are kept
once. When ``FANOUT`` runs have gathered on a
level they are merged into one run on the next, so a key is rewritten only a
few times however many batches arrive.

Documents are then cleaned by a semi-join of their line hashes with the keys
that enough documents hold, which finds the lines to drop. Only hashes and line numbers are shuffled for it;
a line that a large share of all documents hold is counted before the shuffle,
and its rows in the join are split by Spark.

Empty lines, and lines of white space alone, have an empty key and always stay.
A null or empty text is one empty line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.workspace import fresh_folder, written

FANOUT = 4
SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(text: Column) -> Column:
    """The keys of a text's lines, in order. ASCII text takes the faster of two ways to the same result."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.transform(F.split(lower, "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)))


def key_hashes(keys: Column) -> Column:
    """Two 64-bit hashes of each key, as one structure; null for an empty key."""
    return F.transform(keys, lambda key: F.when(key != "", F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))))


def whole_text() -> Column:
    return F.coalesce("text", F.lit(""))


class LineIndex:
    """Runs of (hash, documents) in levels; one process adds to an index at a time.

    Keys that ``enough`` documents of one run hold are counted no further.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, enough: int | None = None):
        self.spark = spark
        self.enough = enough
        self.folder = folder or fresh_folder(spark, "line-index")
        self.levels: list[list[str]] = []
        self.runs = 0

    def add(self, docs: DataFrame) -> None:
        """Counts a batch of documents and adds it as a run."""
        keys = docs.select(F.explode(key_hashes(F.array_distinct(line_keys(whole_text())))).alias("key")).where("key IS NOT NULL")
        counts = keys.groupBy("key.a", "key.b").agg(F.count("*").alias("documents"))
        if self.enough and self.paths():
            counts = counts.join(self.spark.read.parquet(*self.paths()).where(F.col("documents") >= self.enough), ["a", "b"], "left_anti")
        self.place(counts, 0)

    def paths(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def place(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self.runs}"
        self.runs += 1
        counts.sortWithinPartitions("a", "b").write.parquet(path)
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            merged = self.merged(self.levels[level])
            self.levels[level] = []
            self.place(merged, level + 1)

    def merged(self, paths: list[str]) -> DataFrame:
        runs = [self.spark.read.parquet(path) for path in paths]
        return reduce(DataFrame.unionByName, runs).groupBy("a", "b").agg(F.sum("documents").alias("documents"))

    def shared(self, least_documents: int) -> DataFrame:
        """The hashes of the keys that ``least_documents`` or more documents hold."""
        if self.enough and least_documents > self.enough:
            raise ValueError(f"this index counts keys up to {self.enough} documents only")
        paths = self.paths()
        counts = self.spark.read.parquet(paths[0]) if len(paths) == 1 else self.merged(paths)
        return written(counts.where(F.col("documents") >= least_documents).select("a", "b"), "shared-lines")


def drop_shared_lines(docs: DataFrame, index: LineIndex, least_documents: int = 10) -> DataFrame:
    """``doc_id``, ``n_lines`` before, ``n_dropped``, and the ``text`` of the lines that stay, joined by line breaks."""
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("row", F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "doc_id", "text").alias("b")))
    lines = rows.select("row", F.posexplode(key_hashes(line_keys(F.col("text")))).alias("line", "key"))
    keyed = lines.where("key IS NOT NULL").select("row", "line", "key.a", "key.b")
    shared = index.shared(least_documents)
    dropped = keyed.join(shared, ["a", "b"], "left_semi").groupBy("row").agg(F.collect_set("line").alias("dropped"))
    split = rows.join(dropped, "row", "left").select("doc_id", "dropped", F.split("text", "\n", -1).alias("lines"))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(numbers, lambda number: F.col("lines")[number]))
    return split.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("text"))
