"""Whole texts in Arrow batches: their words, and columns measured per document.

Documents are rows with a ``doc_id`` and a ``text``; other columns are carried
or ignored, whatever their names. A null text counts as an empty one. Batches
are cut into slices of a few MB of text, so memory follows the longest single
text and not the batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """The words of several texts: those of text ``i`` are ``first[i]`` up to ``first[i + 1]``."""

    words: pa.LargeStringArray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def plain(texts: pa.Array) -> pa.LargeStringArray:
    """The texts without nulls, and from the start of their buffers: Arrow's case functions misread slices."""
    return mapped_bytes(pc.fill_null(texts.cast(pa.large_string()), ""), np.arange(256, dtype=np.uint8))


def text_bytes(texts: pa.LargeStringArray) -> np.ndarray:
    """The UTF-8 bytes of all texts, end to end."""
    if not len(texts):
        return np.zeros(0, np.uint8)
    first, last = np.frombuffer(texts.buffers()[1], np.int64)[[texts.offset, texts.offset + len(texts)]]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last]


def mapped_bytes(texts: pa.LargeStringArray, table: np.ndarray) -> pa.LargeStringArray:
    """The texts with every byte replaced as the table of 256 says; it must leave bytes from 0x80 alone."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    offsets = np.concatenate([np.zeros(1, np.int64), ends])
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(table[text_bytes(texts)]))


def alphanumeric_table(keep: bytes = b"") -> np.ndarray:
    """Lower-cases A-Z and turns ASCII characters other than letters, digits and ``keep`` into spaces."""
    table = np.arange(256, dtype=np.uint8)
    for code in range(128):
        if chr(code).isalnum():
            table[code] = ord(chr(code).lower())
        elif code not in keep:
            table[code] = 32
    return table


def words_of(texts: pa.LargeStringArray) -> Words:
    """Runs of characters other than ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten()
    full = pc.greater(pc.binary_length(pieces), 0)
    before = running(full.to_numpy(zero_copy_only=False))
    offsets = lists.offsets.to_numpy()
    return Words(pieces.filter(full), before[offsets - offsets[0]])


def running(values: np.ndarray) -> np.ndarray:
    """Running totals with a leading zero."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The total of each text's values."""
    return np.diff(running(values)[first])


def text_slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in row ranges of at most ``limit`` bytes of text, or of one row."""
    ends = running(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def per_document(docs: DataFrame, columns: str, measure: Callable[[pa.LargeStringArray], list]) -> DataFrame:
    """``doc_id`` and the columns (given as DDL) that ``measure`` returns for an array of whole texts."""
    frame = docs.select("doc_id", "text")
    schema = StructType([frame.schema["doc_id"], *StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in measure(plain(part.column("text")))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found], names=schema.names)

    return frame.mapInArrow(run, schema)


def accepted(docs: DataFrame, accept: Callable[[pa.LargeStringArray], np.ndarray]) -> DataFrame:
    """The rows whose whole text ``accept`` marks true, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield part.filter(pa.array(accept(plain(part.column("text"))), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Marks the third of the documents whose labels are kept for measuring, never for learning."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 3 == 1


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``rows`` labelled documents of each label, none of them held out.

    The choice is by hash, so reruns agree. Only the chosen ids are broadcast,
    at most twice ``rows`` of them; the documents themselves aren't shuffled.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(~held_out())
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for value in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]).distinct())
    return docs.select("doc_id", "text").join(ids, "doc_id").select("text", "label")


def sampled_from(labels: DataFrame, label: str, rows: int) -> np.ndarray:
    """How many labelled documents each one in the sample stands for, by label: above 1 once there are more than ``rows``."""
    counts = dict(labels.where(~held_out()).groupBy(label).count().collect())
    return np.array([max(1.0, counts.get(value, 0) / max(1, rows)) for value in (0, 1)])


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[str], np.ndarray]:
    """The labelled sample on the driver, in an order that mixes the labels and is the same in every run."""
    found = [(zlib.crc32((r.text or "").encode()), r.text or "", r.label) for r in labelled_sample(docs, labels, label, rows).collect()]
    return [text for _, text, _ in sorted(found)], np.array([value for _, _, value in sorted(found)], float)
