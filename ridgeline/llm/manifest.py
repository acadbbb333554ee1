"""A Merkle manifest: digests that prove which rows a dataset holds, and in what state.

Every row is a leaf. The leaves of a source, in order of ``doc_id``, form a
tree in which each node is the digest of up to ``FANOUT`` consecutive nodes below it; the roots
of the sources, in order of their names, form one more tree. Whoever knows the
root can check any single row with the digests of its siblings.

The nodes lie in a log of segments. A segment is an aligned part of a tree, a
subtree of ``SEGMENT`` leaves at most, and one task builds it leaf by leaf and
appends every node as it is finished, so children come before their parent and
a segment ends with its own root. Where a node lies then follows from the number of leaves
alone (:func:`position`), and siblings are read from there. The roots of segments are the
leaves of the next round, so trees of any size take a few rounds, and a source
with most of the rows is spread over many tasks.

Rows equal in source and ``doc_id`` are ordered by their digests. Null fields,
sources and ids are values like any other; a dataset without rows has no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, LongType, StringType, StructType

from ridgeline.workspace import written

FANOUT = 16
SEGMENT_LEVELS = 3
SEGMENT = FANOUT**SEGMENT_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<before: string, after: string>>"


class Manifest(NamedTuple):
    """The log of the sources' trees and that of the tree over them, each in rounds from the leaves up."""

    rounds: list[DataFrame]
    top: list[DataFrame]


def row_digest(*fields: Column) -> Column:
    """The SHA-256 (hexadecimal) of the fields' texts, each behind its length in bytes; a null is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a row with this digest leads to."""
    return F.aggregate(siblings, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


# --------------------------------------------------------------------------- the log


def write_manifest(docs: DataFrame, **keep: Column) -> Manifest:
    """Builds the manifest of ``docs``; each leaf also keeps the given columns beside its ``doc_id``."""
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")  # a null source comes first
    digest = F.unhex(row_digest(*map(F.col, FIELDS))).alias("digest")
    held = F.struct("doc_id", *[column.alias(name) for name, column in keep.items()]).alias("held")
    rounds = forest(numbered(written(docs.select(tree, digest, held), "leaves"), "held.doc_id"))
    roots = [round_.where(F.col("leaves") <= SEGMENT).select(F.lit("").alias("tree"), last_node().alias("digest"), F.struct("tree").alias("held")) for round_ in rounds]
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return Manifest(rounds, forest(numbered(written(every, "source-roots"), "held.tree")))


def numbered(leaves: DataFrame, order: str) -> DataFrame:
    """Adds ``place``, from 0 in order within the tree, and ``leaves``, the tree's number of them.

    Rows are sorted over all tasks; a place is the row's place in its range plus the sizes of the ranges before.
    """
    by = ["tree", order, "digest"]
    ranges = leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("row", F.monotonically_increasing_id())
    ranges = written(ranges, "sorted-leaves").withColumn("range", F.shiftrightunsigned("row", 33))
    sizes = ranges.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("tree", "range", (F.col("first") - before).alias("shift"), F.sum("size").over(tree).alias("leaves"))
    return ranges.join(sizes, ["tree", "range"]).select("tree", (F.col("row") - F.col("shift")).alias("place"), "leaves", "digest", "held")


def forest(leaves: DataFrame) -> list[DataFrame]:
    """All trees over the leaves, round by round until each is down to one segment."""
    rounds = [written(segments(leaves), "segments")]
    while not (open_ := rounds[-1].where(F.col("leaves") > SEGMENT)).isEmpty():
        held = F.lit(None).cast(leaves.schema["held"].dataType).alias("held")
        above = F.ceil(F.col("leaves") / SEGMENT).alias("leaves")
        rounds.append(written(segments(open_.select("tree", F.col("segment").alias("place"), above, last_node().alias("digest"), held)), "segments"))
    return rounds


def last_node() -> Column:
    """A segment's own root: its last node."""
    return F.substring("nodes", -32, 32)


def segments(leaves: DataFrame) -> DataFrame:
    """``tree``, ``segment`` (its number), ``leaves`` of the tree, ``nodes`` and what the leaves ``held``, a row for each segment."""
    rows = leaves.withColumn("segment", F.expr(f"place DIV {SEGMENT}"))
    schema = StructType([rows.schema["tree"], rows.schema["segment"], rows.schema["leaves"]]).add("nodes", BinaryType()).add("held", ArrayType(rows.schema["held"].dataType))

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("place").combine_chunks()
        nodes = subtree(group["digest"].to_pylist(), levels(group["leaves"][0].as_py()))
        held = group["held"].combine_chunks()
        held = pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held)
        return pa.table([group["tree"][:1], group["segment"][:1], group["leaves"][:1], pa.array([nodes], pa.binary()), held], names=schema.names)

    return rows.groupBy("tree", "segment").applyInArrow(build, schema)


def levels(leaves: int) -> int:
    """Levels above the leaves of a segment, in a tree of so many leaves."""
    return next((level for level in range(SEGMENT_LEVELS) if FANOUT**level >= leaves), SEGMENT_LEVELS)


def subtree(leaves: list[bytes], height: int) -> bytes:
    """All nodes over the leaves in the order in which they are finished."""
    log: list[bytes] = []
    waiting: list[list[bytes]] = [[] for _ in range(height + 1)]

    def finish(node: bytes, level: int) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < height and len(waiting[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        finish(hashlib.sha256(b"".join(run).hex().encode()).digest(), level + 1)

    for leaf in leaves:
        finish(leaf, 0)
    for level in range(height):
        if waiting[level]:
            close(level)
    return b"".join(log)


def position(level: int, index: np.ndarray, leaves: int, height: int) -> np.ndarray:
    """Where the ``index``-th node of a level lies in a segment of so many leaves.

    It is finished right after its last leaf and the nodes of lower levels that end there; nodes of higher
    levels come before it if they end with an earlier leaf.
    """
    last = np.minimum((index + 1) * FANOUT**level, leaves)
    lower = sum(-(-last // FANOUT**k) for k in range(level + 1))
    return lower + sum((last - 1) // FANOUT**k for k in range(level + 1, height + 1)) - 1


# --------------------------------------------------------------------------- proofs


def proofs(manifest: Manifest) -> DataFrame:
    """What each leaf keeps, with ``leaf``, ``subroot`` (its source's), ``root`` and ``siblings``.

    ``siblings`` has for each level from the leaf to the root the digests before and after the row's own node.
    """
    start = manifest.top[-1].select("tree", F.array().cast(SIBLINGS).alias("above"), F.lower(F.hex(last_node())).alias("tree_root"))
    top = opened(manifest.top, start)
    sources = top.select("held.tree", F.col("siblings").alias("above"), F.struct(F.col("leaf").alias("subroot"), F.col("tree_root").alias("root")).alias("tree_root"))
    return opened(manifest.rounds, sources).select("held.*", "leaf", "tree_root.*", "siblings")


def opened(rounds: list[DataFrame], trees: DataFrame) -> DataFrame:
    """The leaves of all trees with their siblings on each level; ``trees`` has what lies ``above`` the root of each."""
    found = None
    for segs in reversed(rounds):
        whole = segs.where(F.col("leaves") <= SEGMENT).join(trees, "tree")
        if found is not None:
            above = found.select("tree", F.col("place").alias("segment"), F.col("siblings").alias("above"), "tree_root")
            whole = whole.unionByName(segs.where(F.col("leaves") > SEGMENT).join(above, ["tree", "segment"]))
        found = with_siblings(whole)
    return found


def with_siblings(segs: DataFrame) -> DataFrame:
    held = segs.schema["held"].dataType.elementType
    schema = StructType([segs.schema["tree"]]).add("place", LongType()).add("held", held).add("leaf", StringType()).add("siblings", DataType.fromDDL(SIBLINGS)).add(segs.schema["tree_root"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                tree, segment, leaves, nodes, above = (part.column(name)[0].as_py() for name in ("tree", "segment", "leaves", "nodes", "above"))
                held = part.column("held").flatten()
                digests, before, after = siblings(nodes.hex(), len(held), levels(leaves), above)
                steps = len(before) // len(held)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(held) + 1) * steps, pa.int32()), pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]))
                place = segment * SEGMENT + np.arange(len(held))
                root = part.column("tree_root").take(pa.array(np.zeros(len(held), np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array([tree] * len(held), pa.string()), pa.array(place), held, pa.array(digests), lists, root], names=schema.names)

    return segs.select("tree", "segment", "leaves", "nodes", "held", "above", "tree_root").mapInArrow(read, schema)


def siblings(nodes: str, leaves: int, height: int, above: list[dict]) -> tuple[list[str], list[str], list[str]]:
    """The leaves' digests, and for each leaf in turn the digests before and after its node on every level."""
    digests, rows = [], []
    for level in range(height + 1):
        places = position(level, np.arange(-(-leaves // FANOUT**level)), leaves, height)
        own = [nodes[64 * place : 64 * place + 64] for place in places.tolist()]
        digests = digests or own
        if level < height:
            run = [own[start : start + FANOUT] for start in range(0, len(own), FANOUT)]
            sides = [("".join(r[:i]), "".join(r[i + 1 :])) for r in run for i in range(len(r))]
            rows.append([sides[leaf // FANOUT**level] for leaf in range(leaves)])
    rows += [[(step["before"], step["after"])] * leaves for step in above]
    flat = [side for leaf in zip(*rows, strict=True) for side in leaf]
    return digests, [before for before, _ in flat], [after for _, after in flat]
