"""Language-model scores by stupid backoff, from word-pair counts of the corpus itself.

A word after another scores by how often other documents continue the earlier
word with it. A pair that no other document has backs off to the share of the
word alone, times ``BACKOFF``.

Texts are kept as blocks of some MB, with their words as numbers in the block's
own vocabulary. A block asks for the counts of its distinct words and pairs,
each once and by a 64-bit key, in one list for each range of keys. The lists of
a range are added up together, and every block gets back, in the order it
asked, what the other blocks hold. So no part of the model is broadcast, a very
frequent pair comes once from each block, and no key is sent twice. Two of some
billion keys may coincide by chance; their counts are then added.

Words are runs of characters other than white space, with A-Z lower-cased. A
text's first word follows an empty one. Rows that share a ``doc_id`` are scored
as one document; one without words has 0 words and a null score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgeline.llm.texts import plain, running, text_slices, words_of
from ridgeline.workspace import written

BACKOFF = 0.4
BLOCK_BYTES = 8 << 20
#: A range of keys is added up in one task; there is one for so many words of the corpus.
RANGE_WORDS = 2_000_000
#: Sets a pair's earlier word apart from its later one.
EARLIER = np.uint64(0x9E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with the first bytes of all together, then the second, and so on."""
    return zstandard.ZstdCompressor().compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def text_blocks(docs: DataFrame) -> DataFrame:
    """One row for each block: its ``doc_ids``, the words in each text, all words as numbers, and the hash of each number."""
    frame = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, BLOCK_BYTES):
                found = words_of(pc.ascii_lower(plain(part.column("text"))))
                coded = found.words.dictionary_encode()
                hashes = np.array([xxhash.xxh64_intdigest(w) for w in ("", *coded.dictionary.to_pylist())], np.uint64)
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc_id"))
                columns = [packed(np.diff(found.first)), packed(coded.indices.to_numpy().astype(np.int64) + 1), hashes.tobytes()]
                yield pa.RecordBatch.from_arrays([ids, pa.array([len(found.words)]), *(pa.array([c]) for c in columns)], names=["doc_ids", "n_words", "sizes", "words", "hashes"])

    schema = f"doc_ids array<{frame.schema['doc_id'].dataType.simpleString()}>, n_words bigint, sizes binary, words binary, hashes binary"
    return frame.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


class Block(NamedTuple):
    """A block's words and distinct pairs, and how often it holds each.

    ``keys`` are those of all pairs, of all words (the empty one first), and of
    any word. ``counts`` has two rows: how often each is there, and how many
    texts end with it.
    """

    sizes: np.ndarray
    pair_of: np.ndarray
    earlier: np.ndarray
    word: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def block_of(row: dict) -> Block:
    sizes, words, hashes = unpacked(row["sizes"]), unpacked(row["words"]), np.frombuffer(row["hashes"], np.uint64)
    edges = running(sizes)
    first, end = edges[:-1][sizes > 0], edges[1:][sizes > 0]
    before = np.roll(words, 1)
    before[first] = 0
    pairs, pair_of = np.unique(before * len(hashes) + words, return_inverse=True)
    earlier, word = np.divmod(pairs, len(hashes))
    held = np.bincount(words, minlength=len(hashes))
    held[0] = len(first)
    counts = np.zeros((2, len(pairs) + len(hashes) + 1), np.int64)
    counts[0] = np.concatenate([np.bincount(pair_of, minlength=len(pairs)), held, [len(words)]])
    counts[1, len(pairs) : -1] = np.bincount(words[end - 1], minlength=len(hashes))
    keys = np.concatenate([hashes[earlier] * EARLIER + hashes[word], hashes, np.zeros(1, np.uint64)])
    return Block(sizes, pair_of, earlier, word, keys, counts)


def asked_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """Each block's keys in ascending order, as gaps, with their counts: one row for each range of keys."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = block_of(row)
                order = np.argsort(block.keys)
                keys, counts = block.keys[order], block.counts[:, order]
                edges = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
                rows = [
                    {"block": row["block"], "part": part, "gaps": packed(np.diff(keys[a:b], prepend=np.uint64(0))), "counts": packed(counts[:, a:b].ravel())}
                    for part, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
                    if a < b
                ]
                yield pa.RecordBatch.from_pylist(rows)

    return blocks.select("block", "sizes", "words", "hashes").mapInArrow(run, "block bigint, part bigint, gaps binary, counts binary")


def counts_elsewhere(asked: pa.Table) -> pa.Table:
    """For the lists of one range: how often the other blocks hold each key, in the order of the list."""
    keys = [np.cumsum(unpacked(gaps).view(np.uint64)) for gaps in asked["gaps"].to_pylist()]
    edges = running(np.array([len(k) for k in keys]))
    keys = np.concatenate(keys)
    distinct, place = np.unique(keys, return_inverse=True)
    del keys
    others = np.concatenate([unpacked(counts).reshape(2, -1) for counts in asked["counts"].to_pylist()], 1)
    for own in others:
        own[:] = np.bincount(place, own, len(distinct)).astype(np.int64)[place] - own
    answers = [packed(others[:, a:b].ravel()) for a, b in zip(edges, edges[1:], strict=False)]
    return pa.table({"block": asked["block"], "part": asked["part"], "others": pa.array(answers, pa.binary())})


def log_scores(block: Block, others: np.ndarray, backoff: float) -> np.ndarray:
    """For each text, the sum of the natural logs of its words' scores."""
    counts = block.counts.copy()
    counts[:, np.argsort(block.keys)] += others
    n_pairs = len(block.earlier)
    pair_count, (word_count, ending), total = counts[0, :n_pairs], counts[:, n_pairs:-1], counts[0, -1]
    text_of = np.repeat(np.arange(len(block.sizes)), block.sizes)
    met, n = np.unique(text_of * n_pairs + block.pair_of, return_counts=True)
    text, pair = np.divmod(met, max(1, n_pairs))
    elsewhere = pair_count[pair] - n
    continued = (word_count - ending)[block.earlier[pair]]
    score = np.where(elsewhere > 0, elsewhere / continued, backoff * word_count[block.word[pair]] / max(1, total))
    return np.bincount(text, np.log(score) * n, len(block.sizes)).astype(float)


def language_scores(docs: DataFrame, backoff: float = BACKOFF) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``, the mean natural log of the words' scores."""
    blocks = written(text_blocks(docs), "text-blocks")
    ranges = 1 + (blocks.agg(F.sum("n_words")).first()[0] or 0) // RANGE_WORDS
    answers = asked_counts(blocks, ranges).groupBy("part").applyInArrow(counts_elsewhere, "block bigint, part bigint, others binary")
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n_words bigint, log_score double")])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = block_of(texts.select(["sizes", "words", "hashes"]).to_pylist()[0])
        others = np.concatenate([unpacked(x).reshape(2, -1) for x in answers.sort_by("part")["others"].to_pylist()], 1)
        ids = texts["doc_ids"].combine_chunks().flatten()
        return pa.table([ids, pa.array(block.sizes), pa.array(log_scores(block, others, backoff))], names=schema.names)

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    sums = scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    return sums.select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("score"))
