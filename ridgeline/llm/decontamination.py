"""Finds passages of benchmark items in training documents.

Words are runs of letters and digits (and any character beyond ASCII) with A-Z
lower-cased, so punctuation and spacing don't hide a copy. An item's windows
are its runs of ten words; a shorter item is one window. The windows of a
benchmark are broadcast as a set of hashes, each document's windows are looked
up in it, and hits are compared word by word.

What is broadcast is bounded: beyond ``BLOCK_BYTES`` of text the benchmark is
split into blocks, and the documents are scanned once for each block. Items
without words are never found. Items with the same id count as one; an item
with a null id marks words but isn't listed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgeline.llm.texts import Words, accepted, alphanumeric_table, mapped_bytes, plain, running, sums, text_slices, words_of
from ridgeline.workspace import written

WINDOW = 10
BLOCK_BYTES = 32 << 20
#: Odd multiplier of the rolling window hash.
STEP = np.uint64(0x9E3779B97F4A7C15)


class Windows(NamedTuple):
    """A benchmark's windows, in the order of their hashes: of one length, from one place in its words."""

    vocabulary: pa.LargeStringArray
    words: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    ids: list[str | None]


class Hits(NamedTuple):
    words: Words
    hit: np.ndarray
    items: list[set[str]]


def normal_words(texts: pa.LargeStringArray) -> Words:
    return words_of(mapped_bytes(texts, alphanumeric_table()))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` word numbers."""
    count = max(0, len(words) - length + 1)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = (total ^ words[i : i + count].astype(np.uint64)) * STEP
        total ^= total >> np.uint64(29)
    return total


def windows_of(ids: list[str | None], texts: list[str | None]) -> Windows:
    found = normal_words(plain(pa.array(texts, pa.string())))
    coded = found.words.dictionary_encode()
    words = coded.indices.to_numpy().astype(np.int64)
    sizes = np.diff(found.first)
    parts = []
    for length in sorted({min(WINDOW, int(n)) for n in sizes if n}):
        hashes = window_hashes(words, length)
        start = np.arange(len(hashes))
        item = found.text_of[start]
        fits = (start + length <= found.first[1:][item]) & ((length == WINDOW) | (sizes[item] == length))
        parts.append(np.stack([hashes[fits].view(np.int64), start[fits], np.full(fits.sum(), length), item[fits]]))
    table = np.concatenate(parts, 1) if parts else np.zeros((4, 0), np.int64)
    table = table[:, np.argsort(table[0].view(np.uint64), kind="stable")]
    return Windows(coded.dictionary, words, table[0].view(np.uint64), *table[1:], ids)


def find_windows(texts: pa.LargeStringArray, windows: Windows) -> Hits:
    """The texts' words, which of them lie in a window, and the items found in each text."""
    found = normal_words(texts)
    known = pc.fill_null(pc.index_in(found.words, value_set=windows.vocabulary), -1).to_numpy().astype(np.int64)
    unknown, text = running(known < 0), found.text_of
    opened = np.zeros(len(known) + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    for length in np.unique(windows.length).tolist():
        start = np.arange(max(0, len(known) - length + 1))
        start = start[(unknown[start + length] == unknown[start]) & (start + length <= found.first[1:][text[start]])]
        runs = known[start[:, None] + np.arange(length)]
        hashes = np.full(len(start), length, np.uint64)
        for column in runs.T:
            hashes = (hashes ^ column.astype(np.uint64)) * STEP
            hashes ^= hashes >> np.uint64(29)
        place = np.searchsorted(windows.hashes, hashes)
        alike = np.flatnonzero(place < len(windows.hashes))
        while len(alike := alike[windows.hashes[place[alike]] == hashes[alike]]):
            entry = place[alike]
            same = alike[windows.length[entry] == length]
            entry = place[same]
            true = (windows.words[windows.start[entry][:, None] + np.arange(length)] == runs[same]).all(1)
            np.add.at(opened, start[same[true]], 1)
            np.add.at(opened, start[same[true]] + length, -1)
            for where, item in np.unique(np.stack([text[start[same[true]]], windows.item[entry[true]]]), axis=1).T.tolist():
                if windows.ids[item] is not None:
                    items[where].add(windows.ids[item])
            place[alike] += 1
            alike = alike[place[alike] < len(windows.hashes)]
    return Hits(found, np.cumsum(opened)[:-1] > 0, items)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[DataFrame]:
    """The items in blocks of about ``block_bytes`` of text, by a hash of the item."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items for block in range(blocks)]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``items`` (sorted ids as text) and ``spans`` (start and end in words) of every whole text."""
    frame = docs.select("doc_id", "text").withColumns({
        "n_words": F.lit(0).cast("long"), "items": F.array().cast("array<string>"),
        "spans": F.array().cast("array<struct<start: bigint, end: bigint>>"),
    })
    blocks = benchmark_blocks(benchmark, block_bytes)
    for block in blocks[:-1]:
        frame = written(scanned(frame, block, last=False), "benchmark-scan")
    return scanned(frame, blocks[-1], last=True)


def scanned(frame: DataFrame, block: DataFrame, last: bool) -> DataFrame:
    """Adds one block's finds to those so far; the last scan leaves the text out."""
    rows = block.collect()
    windows = frame.sparkSession.sparkContext.broadcast(windows_of([r.item_id for r in rows], [r.text for r in rows]))
    schema = StructType([f for f in frame.schema if not (last and f.name == "text")])

    def run(batches):
        for batch in batches:
            for part in text_slices(batch):
                hits = find_windows(plain(part.column("text")), windows.value)
                items = [sorted({*old, *new}) for old, new in zip(part.column("items").to_pylist(), hits.items, strict=True)]
                spans = [merged(old, new) for old, new in zip(part.column("spans").to_pylist(), hit_spans(hits), strict=True)]
                found = {"n_words": pa.array(np.diff(hits.words.first)), "items": pa.array(items, part.column("items").type), "spans": pa.array(spans, part.column("spans").type)}
                yield pa.RecordBatch.from_arrays([found.get(n, part.column(n)) for n in schema.names], names=schema.names)

    return frame.mapInArrow(run, schema)


def hit_spans(hits: Hits) -> list[list[dict[str, int]]]:
    """Per text, its runs of hit words."""
    spans: list[list[dict[str, int]]] = [[] for _ in hits.items]
    for text in np.flatnonzero(sums(hits.hit, hits.words.first)).tolist():
        edges = np.diff(hits.hit[hits.words.first[text] : hits.words.first[text + 1]].astype(np.int8), prepend=0, append=0)
        spans[text] = [{"start": a, "end": b} for a, b in zip(np.flatnonzero(edges > 0).tolist(), np.flatnonzero(edges < 0).tolist(), strict=True)]
    return spans


def merged(old: list[dict[str, int]], new: list[dict[str, int]]) -> list[dict[str, int]]:
    """Both lists of spans as one, without overlaps."""
    out: list[dict[str, int]] = []
    for span in sorted([*old, *new], key=lambda s: s["start"]) if old else new:
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns."""
    blocks = benchmark_blocks(benchmark, block_bytes)
    for block in blocks[:-1]:
        docs = written(without_windows(docs, block), "benchmark-scan")
    return without_windows(docs, blocks[-1])


def without_windows(docs: DataFrame, block: DataFrame) -> DataFrame:
    rows = block.collect()
    windows = docs.sparkSession.sparkContext.broadcast(windows_of([r.item_id for r in rows], [r.text for r in rows]))
    return accepted(docs, lambda texts: clean_texts(texts, windows.value))


def clean_texts(texts: pa.LargeStringArray, windows: Windows) -> np.ndarray:
    hits = find_windows(texts, windows)
    return sums(hits.hit, hits.words.first) == 0
