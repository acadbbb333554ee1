"""Token ids on disk as compressed byte planes.

All ids of a corpus form one sequence: document after document in the order of
given columns, or else of ascending ``doc_id``, each closed by an end id. The
sequence is cut into blocks of a fixed number of ids. A block's ids are
transposed into planes, the first bytes of all ids, then the second and so on,
and each plane is compressed with Zstandard: high bytes hardly vary and take
almost no room.

A folder holds two Parquet tables. ``blocks`` has the planes of each block and
the documents in it; ``index`` says which ids of the whole sequence each block
holds, so any range can be read alone. Sorted ranges of documents are written
as shards by separate tasks, and blocks are read back in any order.

Rows that share a ``doc_id`` follow each other in the order of a hash of their
text; a null ``doc_id`` comes first. A null text counts as an empty one and has
the end id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgeline.llm.texts import plain, running, text_slices
from ridgeline.llm.token_encoder import token_encoder

BLOCK_IDS = 1 << 16
ID_BYTES = 4
LEVEL = 3

PARTS = "array<struct<doc_id: {doc_id}, first: bigint, before: bigint, n: bigint, ends: boolean>>"
BLOCKS = "shard int, block bigint, first bigint, n_ids bigint, parts " + PARTS + ", planes array<binary>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    packed = zstandard.ZstdCompressor(level=LEVEL)
    return [packed.compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, ID_BYTES).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    unpacked = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(unpacked.decompress(plane), np.uint8) for plane in planes], 1).copy().view("<u4").ravel()


def blocks_of(texts: Iterator[tuple[list, np.ndarray, np.ndarray]], shard: int, block_ids: int) -> Iterator[dict]:
    """Cuts one shard's documents, given as ids with their numbers per document, into blocks."""
    ids, docs, begin, end = np.zeros(0, np.uint32), [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = block = 0  # of the ids that wait

    def cut(size: int) -> dict:
        low, high = np.searchsorted(end, first, "right"), np.searchsorted(begin, first + size, "left")
        parts = [
            {"doc_id": docs[i], "first": begin[i], "before": max(first - begin[i], 0), "n": min(end[i], first + size) - max(begin[i], first), "ends": end[i] <= first + size}
            for i in range(low, high)
        ]
        return {"shard": shard, "block": block, "first": first, "n_ids": size, "parts": parts, "planes": to_planes(ids[:size])}

    for names, more, lengths in texts:
        waiting = end > first
        edges = first + len(ids) + running(lengths)
        docs = [d for d, w in zip(docs, waiting, strict=True) if w] + names
        begin, end = np.append(begin[waiting], edges[:-1]), np.append(end[waiting], edges[1:])
        ids = np.append(ids, more)
        while len(ids) >= block_ids:
            yield cut(block_ids)
            ids, first, block = ids[block_ids:], first + block_ids, block + 1
    if len(ids):
        yield cut(len(ids))


def write_ids(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS, order_by: tuple[str, ...] = ()
) -> None:
    """Encodes whole texts with the tokenizer in that file and writes their ids to ``folder``.

    Documents follow each other by the columns of ``order_by``, then by ``doc_id``.
    The tokenizer must drop white space, so that a text's ids are those of its words.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text())
    order = [*order_by, "doc_id", F.xxhash64("text")]
    frame = docs.select(*order_by, "doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    schema = StructType.fromDDL(BLOCKS.format(doc_id=frame.schema["doc_id"].dataType.simpleString()))
    arrow = to_arrow_schema(schema)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
        encoder = token_encoder(definition.value)
        for batch in batches:
            for part in text_slices(batch):
                ids, lengths = encoder.encode_by_word(plain(part.column("text")))
                closed = np.insert(ids, np.cumsum(lengths), np.uint32(end_id))
                yield part.column("doc_id").to_pylist(), closed, lengths + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in blocks_of(encoded(batches), TaskContext.get().partitionId(), block_ids):
            yield pa.RecordBatch.from_pylist([row], schema=arrow)

    frame.mapInArrow(pack, schema).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks").select("shard", "block", "first", "n_ids")
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard, not for its blocks
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_first"))
    index = blocks.join(starts, "shard").select("shard", "block", (F.col("shard_first") + F.col("first")).alias("first"), "n_ids")
    index.write.parquet(f"{folder}/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, from the files alone."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    doc_id = blocks.schema["parts"].dataType.elementType["doc_id"].dataType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, parts, planes in zip(*(batch.column(n) for n in ("shard", "parts", "planes")), strict=True):
                data = memoryview(from_planes(planes.as_py()).tobytes())
                parts = pa.RecordBatch.from_struct_array(parts.values)
                edges = (running(parts.column("n").to_numpy()) * ID_BYTES).tolist()
                whole = (parts.column("before").to_numpy() == 0) & parts.column("ends").to_numpy(zero_copy_only=False)
                pieces = [data[a:b] for a, b in zip(edges, edges[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard.as_py()] * len(pieces), pa.int32()), parts.column("first"), parts.column("doc_id"), parts.column("before"), parts.column("n"),
                    pa.array([zlib.crc32(p) if w else None for p, w in zip(pieces, whole, strict=True)], pa.int64()),
                    pa.array([None if w else bytes(p) for p, w in zip(pieces, whole, strict=True)], pa.binary()),
                ], names=["shard", "first", "doc_id", "before", "n", "crc", "ids"])

    parts = blocks.select("shard", "parts", "planes").mapInArrow(
        unpack, f"shard int, first bigint, doc_id {doc_id}, before bigint, n bigint, crc bigint, ids binary")
    pieces = F.array_sort(F.collect_list(F.when(F.col("ids").isNotNull(), F.struct("before", "ids"))))
    joined = F.unhex(F.array_join(F.transform(pieces, lambda piece: F.hex(piece["ids"])), ""))
    docs = parts.groupBy("shard", "first").agg(
        F.first("doc_id").alias("doc_id"), F.sum("n").alias("n_tokens"), F.coalesce(F.max("crc"), F.crc32(joined)).alias("ids_crc32"))
    starts = spark.read.parquet(f"{folder}/index").where("block = 0").select("shard", F.col("first").alias("shard_first"))
    return docs.join(starts, "shard").select("doc_id", (F.col("shard_first") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
