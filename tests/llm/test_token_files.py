"""Token ids written and read back, against encoding each text whole."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridgeline.llm import bitplanes, mixing
from ridgeline.llm.token_encoder import TokenEncoder
from ridgeline.workspace import fresh_folder


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_give_the_ids_of_whole_texts(path, odd_texts, prose):
    texts = [t or "" for t in odd_texts[:9]] + ["it's I'LL don't", "Σίσυφος ΟΔΥΣΣΕΥΣ", "é ́a x", "<|endoftext|> a<|endoftext|>b", "1,204.50 \x00 \x1c", prose(4, 500)]
    encoder = TokenEncoder(open(path).read())
    for _ in range(2):  # with and without words seen before
        ids, lengths = encoder.encode_by_word(pa.array(texts, pa.large_string()))
        whole, sizes = encoder.encode(pa.array(texts, pa.large_string()))
        assert ids.tolist() == whole.tolist() and lengths.tolist() == sizes.tolist()


@pytest.mark.parametrize("size", [0, 1, 7, 4096])
def test_planes_round_trip(size):
    ids = np.random.default_rng(size).integers(0, 2**32, size, dtype=np.uint32)
    assert bitplanes.from_planes(bitplanes.to_planes(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("block_ids", [64, 1 << 16])
def test_files_round_trip(spark, odd_docs, path, block_ids):
    folder = fresh_folder(spark, "token-test")
    bitplanes.write_ids(odd_docs, folder, path, end_id=2, block_ids=block_ids)
    got = sorted(bitplanes.read_documents(spark, folder).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(path), 0
    rows = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert len(got) == len(rows)
    for want, row in zip(rows, got, strict=True):
        ids = np.array([*tokenizer.encode(want.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (want.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    index = spark.read.parquet(f"{folder}/index").orderBy("first").collect()
    assert [r.first for r in index] == np.cumsum([0, *(r.n_ids for r in index)])[:-1].tolist()


def test_no_documents(spark, no_docs, path):
    folder = fresh_folder(spark, "token-test")
    bitplanes.write_ids(no_docs, folder, path, end_id=2)
    assert bitplanes.read_documents(spark, folder).count() == 0


def test_files_follow_the_mix(spark, documents, prose, path):
    docs = documents([prose(i, 20) for i in range(330)], ["a"] * 300 + ["b"] * 30)
    mixed = mixing.repeat_to_mix(docs, place="at").localCheckpoint()
    folder = fresh_folder(spark, "token-test")
    bitplanes.write_ids(mixed, folder, path, end_id=2, order_by=("at",))
    got = [r.doc_id for r in bitplanes.read_documents(spark, folder).orderBy("start").collect()]
    assert got == [r.doc_id for r in mixed.orderBy("at").collect()]
    assert len(got) > len(set(got)) and all(a != b for a, b in zip(got, got[1:]))
