"""Near-duplicates by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits. Each is set if it is set in over half of the hashes
of the text's three-word shingles, repeats included. Texts whose fingerprints
differ in at most three bits are linked, and linked texts form groups.

Equal fingerprints are collapsed first, so exact copies cost nothing more. Two
fingerprints that differ in three bits or fewer agree on at least one of four
16-bit blocks, and on at least one of four parts of the other 48 bits. Each
combination of such a block and part is one shard, and each shard gets a
BK-tree: a node's children are keyed by their distance to it, and a search
follows only the edges that can lead to a fingerprint near enough. Shards need
no broadcast, so the number of fingerprints has no bound. A shard returns one
link from each fingerprint to a representative, never all pairs.

A text of fewer words than a shingle is one shingle; a text without words has
fingerprint zero and is linked like any other. Rows without a ``doc_id`` keep a
fingerprint; a group whose rows all lack one has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.components import components
from ridgeline.llm.texts import per_document, words_of
from ridgeline.workspace import written

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every whole text."""
    return per_document(docs, "fingerprint bigint", lambda texts: [simhash(texts)])


def simhash(texts: pa.LargeStringArray) -> np.ndarray:
    words = words_of(pc.ascii_lower(texts))
    spaced = pc.binary_join_element_wise(words.words, *pa.array(["", " "], pa.large_string()))
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[: len(spaced) + 1] if len(spaced) else np.zeros(1, np.int64)
    data = memoryview(spaced.buffers()[2] or b"") if len(spaced) else b""
    sizes = np.diff(words.first)
    shingles = np.where(sizes > 0, np.maximum(1, sizes - SHINGLE_WORDS + 1), 0)
    first = np.concatenate([np.zeros(1, np.int64), np.cumsum(shingles)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    end = np.minimum(start + SHINGLE_WORDS, np.repeat(words.first[1:], shingles))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(offsets[start].tolist(), (offsets[end] - 1).tolist(), strict=True)), np.uint64, len(start))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = [bits[a:b].sum(0, dtype=np.int64) for a, b in zip(first.tolist(), first[1:].tolist(), strict=False)]
    return np.packbits(2 * np.array(ones).reshape(-1, 64) > shingles[:, None], axis=1, bitorder="little").view(np.int64).ravel()


def shard_keys() -> Column:
    """The sixteen shards of a fingerprint: a 16-bit block with a 12-bit part of the rest, numbered by their place."""
    code, keys = F.col("fingerprint"), []
    for block in range(4):
        turned = F.shiftrightunsigned(code, 16 * block).bitwiseOR(F.shiftleft(code, 64 - 16 * block))
        rest = F.shiftrightunsigned(turned, 16)
        for part in range(4):
            place = F.lit((4 * block + part) << 28).cast("long")
            of_rest = F.shiftleft(F.shiftrightunsigned(rest, 12 * part).bitwiseAND(F.lit(4095).cast("long")), 16)
            keys.append(place.bitwiseOR(of_rest).bitwiseOR(turned.bitwiseAND(F.lit(65535).cast("long"))))
    return F.array(keys)


class BKTree:
    """Fingerprints in nodes; a node's children are keyed by their distance to it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.children: list[dict[int, int]] = [{} for _ in codes]
        waiting = [np.arange(len(codes))]
        while waiting:
            group = waiting.pop()
            node, rest = group[0], group[1:]
            distance = np.bitwise_count(codes[rest] ^ codes[node])
            for d in np.unique(distance).tolist():
                branch = rest[distance == d]
                self.children[node][d] = int(branch[0])
                waiting.append(branch)

    def links(self, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each node with all the entries within ``radius`` of it, every entry searching the tree at once."""
        waiting = [(0, np.arange(len(self.codes)))] if len(self.codes) else []
        while waiting:
            node, seekers = waiting.pop()
            distance = np.bitwise_count(self.codes[seekers] ^ self.codes[node]).astype(np.int16)
            yield node, seekers[distance <= radius]
            for d, child in self.children[node].items():
                near = seekers[np.abs(distance - d) <= radius]
                if len(near):
                    waiting.append((child, near))


def shard_links(codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """A link from every linked fingerprint of a shard to the representative of its group there."""
    root = np.arange(len(codes))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for node, near in BKTree(codes).links(radius):
        for other in np.unique(root[near]).tolist():
            a, b = find(node), find(other)
            root[max(a, b)] = min(a, b)
    return [(int(codes[i].view(np.int64)), int(codes[r].view(np.int64))) for i in range(len(codes)) if (r := find(i)) != i]


def near_links(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``a`` and ``b``: links that connect all distinct fingerprints within ``radius`` (3 at most) of each other."""
    if radius > 3:
        raise ValueError("shards hold all fingerprints within a radius of 3, not beyond")
    shards = codes.select(F.explode(shard_keys()).alias("shard"), "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_groups(batches):
            found = shard_links(shard.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return shards.repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInArrow(search, "a bigint, b bigint").distinct()


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each shard of two or more in turn, from rows sorted by shard."""
    held, last = np.zeros(0, np.int64), None
    for batch in batches:
        shard, code = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(shard):
            continue
        alike = np.diff(shard) == 0
        paired = np.append(True, alike) | np.append(alike, True)  # the edges of a batch may pair with its neighbours
        shard, code = shard[paired], code[paired]
        if shard[0] == last:
            code, shard = np.append(held, code), np.append(np.full(len(held), last), shard)
        elif len(held) > 1:
            yield held
        *whole, held = np.split(code, np.flatnonzero(np.diff(shard)) + 1)
        last = shard[-1]
        yield from (group for group in whole if len(group) > 1)
    if len(held) > 1:
        yield held


def near_duplicates(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` of the document's group."""
    marked = written(fingerprints(docs), "fingerprints")
    codes = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "codes")
    roots = written(components(near_links(codes, radius)), "roots")
    grouped = codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(grouped.join(firsts, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One document of each group, that of the smallest ``doc_id``, with all its columns.

    Rows that share a ``doc_id`` count as copies: one stays. Rows without a ``doc_id`` belong to no group and all stay.
    """
    kept = near_duplicates(docs, radius).where("doc_id = component_id").select("doc_id").distinct()
    once = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)
