"""Near-duplicates by word shingles: MinHash signatures find them, the full sets confirm them.

A text's set holds its distinct runs of four words; a shorter text is one run,
and a text without words has an empty set and is linked with nothing. Two texts
are linked if their sets share at least ``LEAST_PERCENT`` of their union, and
linked texts form groups. Words are cut at ASCII white space, with A-Z lower-cased.

Equal sets are collapsed first, so exact copies cost nothing more. Then:

1. Each set is posted under its first ``POSTED`` signature coordinates, in a list for each
   coordinate and value. Two linked sets agree on any one coordinate with a chance of at least 0.8, so
   they miss each other in all ten lists once in ten million times.
2. The sets in a list count on how many of all coordinates they agree. Those below ``LEAST_MATCHES``
   are dropped; a linked pair falls below it about once in a million times.
3. What remains connected is a family. The full sets of its texts are made again, since most texts are in
   no family and their sets needn't be stored. They are compared, and give the links.

A search through a list or a family takes one member after another and finds all those
near it that nothing has led to yet. That connects all that is near each other, yet
returns fewer links than members, and a dense group is done after a few steps.

A list of a frequent passage can be very long. Its members are posted again
in it, under their next coordinates, which tells texts apart that share little else.
Lists and families still too large for a task are dealt into blocks, and every
two blocks meet in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.components import components
from ridgeline.llm.texts import per_document, running, words_of
from ridgeline.workspace import written

SHINGLE_WORDS = 4
LEAST_PERCENT = 80
COORDINATES = 64
LEAST_MATCHES = 34
#: Coordinates that a set is posted under, and how often members of long lists may be posted again.
POSTED = 10
POSTINGS = 2
#: Sets in a list, and shingles in a family, that one task takes.
LIST_SETS = 10_000
FAMILY_SHINGLES = 4_000_000
#: Odd multipliers, one for each coordinate, and the one that mixes words.
MULTIPLIERS = np.random.default_rng(13).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


# --------------------------------------------------------------------------- sets and signatures


def shingle_sets(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of each text's distinct shingles, end to end, and where each text's begin."""
    found = words_of(pc.ascii_lower(texts))
    coded = found.words.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in coded.dictionary.to_pylist()] + [0], np.uint64)
    word = np.append(coded.indices.to_numpy(), len(hashes) - 1)
    sizes = np.diff(found.first)
    shingles = np.where(sizes > 0, np.maximum(1, sizes - SHINGLE_WORDS + 1), 0)
    text = np.repeat(np.arange(len(texts)), shingles)
    start = np.arange(len(text)) + (found.first[:-1] - running(shingles)[:-1])[text]
    mixed = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = np.where(start + k < found.first[1:][text], start + k, len(word) - 1)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + hashes[word[inside]]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
    mixed ^= mixed >> np.uint64(32)
    order = np.lexsort((mixed, text))
    mixed, text = mixed[order], text[order]
    new = np.append(True, (np.diff(mixed) != 0) | (np.diff(text) != 0))[: len(text)]
    return mixed[new], running(np.bincount(text[new], minlength=len(texts)))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text and coordinate the least of its shingles' hashes; texts without shingles get zeros."""
    found = np.zeros((len(first) - 1, COORDINATES), np.uint64)
    full = np.diff(first) > 0
    for coordinate, multiplier in enumerate(MULTIPLIERS if full.any() else ()):
        found[full, coordinate] = np.minimum.reduceat(shingles * multiplier, first[:-1][full])
    return found


def sets_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key``, ``posts`` and ``sketch`` (coordinates whole and cut to a byte), and ``shingles``."""

    def measure(texts: pa.LargeStringArray) -> list:
        shingles, first = shingle_sets(texts)
        signed = signatures(shingles, first)
        parts = [shingles[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        posts = signed[:, : POSTED * POSTINGS].view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(posts) + 1) * posts.shape[1], pa.int32()), pa.array(posts.ravel()))
        sketches = [row.tobytes() for row in signed.astype(np.uint8)]  # the low byte: the high ones of a least hash are mostly zero
        keys = [xxhash.xxh3_128_digest(part) for part in parts]
        return [np.diff(first), pa.array(keys, pa.binary()), lists, pa.array(sketches, pa.binary()), pa.array(parts, pa.binary())]

    return per_document(docs, "n_shingles bigint, set_key binary, posts array<bigint>, sketch binary, shingles binary", measure)


# --------------------------------------------------------------------------- searching in tasks


def spanning_links(members: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all members that ``near`` connects; it tells which of some others are near a member."""
    rest, waiting = np.arange(members), []
    while len(rest):
        if not waiting:
            waiting, rest = [int(rest[0])], rest[1:]
        node = waiting.pop()
        hit = near(node, rest)
        for other in rest[hit].tolist():
            yield node, other
            waiting.append(other)
        rest = rest[~hit]


def agreement(group: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which sets agree with one on enough signature coordinates."""
    codes = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(group.num_rows, -1)
    return lambda node, rest: np.count_nonzero(codes[rest] == codes[node], axis=1) >= LEAST_MATCHES


def sketch_links(group: pa.Table) -> Iterator[tuple[int, int]]:
    return spanning_links(group.num_rows, agreement(group))


def set_links(group: pa.Table) -> Iterator[tuple[int, int]]:
    """Links by full sets: what two sets share is counted for one set against all that agree with it at once."""
    agree = agreement(group)
    parts = [np.frombuffer(part, np.uint64) for part in group["shingles"].to_pylist()]
    known, code = np.unique(np.concatenate(parts), return_inverse=True)
    sizes = np.array([len(part) for part in parts])
    first = running(sizes)
    marked = np.zeros(len(known), bool)

    def near(node: int, rest: np.ndarray) -> np.ndarray:
        hit = agree(node, rest)
        if hit.any():
            hit[hit] = alike(node, rest[hit])
        return hit

    def alike(node: int, rest: np.ndarray) -> np.ndarray:
        own = code[first[node] : first[node + 1]]
        marked[own] = True
        places = np.arange(sizes[rest].sum()) + np.repeat(first[rest] - running(sizes[rest])[:-1], sizes[rest])
        shared = np.add.reduceat(marked[code[places]], running(sizes[rest])[:-1], dtype=np.int64)
        marked[own] = False
        return 100 * shared >= LEAST_PERCENT * (sizes[rest] + len(own) - shared)

    return spanning_links(len(parts), near)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``unit`` of two or more, from rows sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        unit = batch.column("unit").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(unit)) + 1).tolist(), len(unit)]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if start == stop:
                continue
            if unit[start] != last and held:
                yield from complete(held)
                held = []
            last = unit[start]
            held.append(batch.slice(start, stop - start))
    yield from complete(held)


def complete(held: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(part.num_rows for part in held) > 1:
        yield pa.Table.from_batches(held).combine_chunks()


def links_in_units(rows: DataFrame, columns: list[str], search: Callable[[pa.Table], Iterator[tuple[int, int]]]) -> DataFrame:
    """``a`` and ``b``, the keys of linked sets, from a search of each unit's columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list[bytes], list[bytes]] = ([], [])
        for group in whole_groups(batches):
            keys = group["set_key"].to_pylist()
            for a, b in search(group):
                found[0].append(keys[a])
                found[1].append(keys[b])
            if len(found[0]) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in found], names=["a", "b"])
                found = ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in found], names=["a", "b"])

    sorted_rows = rows.select("unit", "set_key", *columns).repartition("unit").sortWithinPartitions("unit")
    return sorted_rows.mapInArrow(run, "a binary, b binary").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def dealt(rows: DataFrame, group: str, size: Column, limit: int) -> DataFrame:
    """Adds ``unit``: the group, or each pair of blocks that a larger group is dealt into. ``size`` is the group's."""
    blocks = F.ceil(size / limit).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda block: (blocks == 1) | (block != own))
    pairs = F.transform(others, lambda block: F.xxhash64(F.col(group), F.least(own, block), F.greatest(own, block)))
    return rows.withColumn("unit", F.explode(pairs))


# --------------------------------------------------------------------------- groups


def candidates(classes: DataFrame, list_sets: int = LIST_SETS) -> DataFrame:
    """Links that connect all sets that meet in a list and agree on enough coordinates."""
    rows, found = classes.select("set_key", "posts", F.lit(0).cast("bigint").alias("list")), None
    for posting in range(POSTINGS):
        posted = rows.select("set_key", "list", F.posexplode(F.slice("posts", POSTED * posting + 1, POSTED)).alias("place", "value"))
        posted = posted.select("set_key", F.xxhash64("list", "place", "value").alias("list"))
        sizes = written(posted.groupBy("list").agg(F.count("*").alias("sets")).where("sets > 1"), "lists")
        long = sizes.where(F.col("sets") > list_sets)
        last = posting == POSTINGS - 1 or long.isEmpty()
        taken = sizes if last else sizes.where(F.col("sets") <= list_sets)
        # Most sets are alone in their lists, so only keys are shuffled to find those that aren't.
        met = posted.join(taken, "list").join(classes.select("set_key", "sketch"), "set_key")
        links = links_in_units(dealt(met, "list", F.col("sets"), list_sets), ["sketch"], sketch_links)
        found = links if found is None else found.unionByName(links)
        if last:
            return found
        rows = posted.join(long, "list").join(classes.select("set_key", "posts"), "set_key").select("set_key", "posts", "list")
    return found


def near_duplicates(docs: DataFrame, list_sets: int = LIST_SETS, family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the document's group.

    Rows without a ``doc_id`` are grouped like others; a group whose rows all lack one has a null id.
    """
    sets = written(sets_of(docs).drop("shingles"), "signatures")
    full = sets.where("n_shingles > 0")
    classes = written(full.groupBy("set_key", "n_shingles", "posts", "sketch").agg(F.min("doc_id").alias("first_id")), "classes")
    families = components(candidates(classes, list_sets)).withColumnRenamed("node", "set_key")
    members = written(families.join(classes.select("set_key", "n_shingles", "first_id"), "set_key"), "families")
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("family_shingles"))
    chosen = written(members.join(sizes, "root").select(F.col("set_key").alias("member"), "first_id", "root", "family_shingles"), "members")
    texts = docs.select("doc_id", "text").join(chosen.select("first_id"), F.expr("doc_id <=> first_id"), "left_semi")
    once = sets_of(texts).join(chosen, F.expr("set_key = member AND doc_id <=> first_id"))
    meeting = dealt(once, "root", F.col("family_shingles"), family_shingles)
    roots = written(components(links_in_units(meeting, ["sketch", "shingles"], set_links)), "roots")

    grouped = classes.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select("set_key", "first_id", F.coalesce("root", "set_key").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(grouped.join(firsts, "root").select("set_key", "component_id"), "groups")
    found = full.select("doc_id", "n_shingles", "set_key").join(named, "set_key").select("doc_id", "n_shingles", "component_id")
    return found.unionByName(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
