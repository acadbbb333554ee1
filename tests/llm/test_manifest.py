"""The manifest against a tree built level by level."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from ridgeline.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the siblings on every level, joined."""
    found, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, node in enumerate(nodes):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            for leaf in under[i]:
                found[leaf].append("".join(run[: i % 16] + run[i % 16 + 1 :]))
        under = [sum(under[i : i + 16], []) for i in range(0, len(nodes), 16)]
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], found


def plain_manifest(rows) -> dict[tuple, tuple]:
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        leaves = [(r.doc_id is not None, r.doc_id or 0, digest(*[field(r[name]) for name in manifest.FIELDS])) for r in rows if r.source == source]
        trees[source] = sorted(leaves), *plain_tree([leaf for *_, leaf in sorted(leaves)])
    root, above = plain_tree([trees[source][1] for source in sources])
    return sorted(
        (leaf, subroot, root, "".join(steps + top))
        for (leaves, subroot, siblings), top in zip(trees.values(), above, strict=True)
        for (*_, leaf), steps in zip(leaves, siblings, strict=True))


def found_manifest(docs) -> list[tuple]:
    joined = F.array_join(F.transform("siblings", lambda level: F.concat(level["before"], level["after"])), "")
    rows = manifest.proofs(manifest.write_manifest(docs)).select("leaf", "subroot", "root", joined, manifest.folded(F.col("leaf"), F.col("siblings")))
    found = [tuple(row) for row in rows.collect()]
    assert all(row[2] == row[4] for row in found)
    return sorted(row[:4] for row in found)


def test_positions_follow_from_sizes():
    for leaves in (1, 2, 15, 16, 17, 33, 256, 257, 700):
        height = manifest.levels(leaves)
        log = manifest.subtree([bytes([i % 256, i // 256]) * 16 for i in range(leaves)], height)
        places = [manifest.position(level, np.arange(-(-leaves // 16**level)), leaves, height) for level in range(height + 1)]
        assert sorted(np.concatenate(places).tolist()) == list(range(len(log) // 32))
        below = [log[32 * p : 32 * p + 32] for p in places[0].tolist()]
        for level in places[1:]:
            below = [hashlib.sha256(b"".join(below[i : i + 16]).hex().encode()).digest() for i in range(0, len(below), 16)]
            assert below == [log[32 * p : 32 * p + 32] for p in level.tolist()]


def test_odd_rows(odd_docs, no_docs):
    assert found_manifest(odd_docs) == plain_manifest(odd_docs.collect())
    assert found_manifest(no_docs) == []


def test_trees_of_several_segments(spark):
    docs = spark.range(2 * manifest.SEGMENT + 1).selectExpr("id AS doc_id", "CAST(id AS string) AS text", "'en' AS lang", "IF(id % 9 = 0, 'b', 'a') AS source", "id AS n_chars")
    docs = docs.unionByName(docs.withColumn("source", F.lit("c")).limit(manifest.SEGMENT + 1))
    assert found_manifest(docs) == plain_manifest(docs.collect())


def test_a_changed_row_no_longer_fits(documents, prose):
    docs = documents([prose(i, 30) for i in range(40)])
    received = manifest.row_digest(*[F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text")) if name == "text" else F.col(name) for name in manifest.FIELDS])
    rows = manifest.proofs(manifest.write_manifest(docs, received=received))
    wrong = rows.where(manifest.folded(F.col("received"), F.col("siblings")) != F.col("root"))
    assert [row.doc_id for row in wrong.collect()] == [7]
