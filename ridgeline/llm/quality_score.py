"""A quality score from compressed sizes.

A text compresses better with a dictionary of texts that resemble it. Two
Zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad, each from the whole length of its texts. Documents are
compressed in pieces, since Zstandard can't refer to a dictionary from far
behind it, and the sizes added up. A document's score comes from the difference between its
two compressed sizes, as a share of the smaller. Text that repeats itself
compresses well with either dictionary, so the calibration also sees the
compression ratio and the length.

Half of the labelled sample fills the dictionaries and the other half fits the
calibration, where each document counts for all those of its label that it was
drawn from: scores follow the shares of good and bad among all labels, however
large the corpus. Empty and null texts get a score like any other. Without labels,
every score is 0.5.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ridgeline.llm.logistic import Calibration, calibrate
from ridgeline.llm.texts import accepted, per_document, sample_texts, sampled_from

#: Labelled documents of each label to learn from, and bytes of each dictionary.
SAMPLE_ROWS = 3000
DICTIONARY_BYTES = 256 << 10
LEVEL = 3
#: Documents are compressed in pieces of this size, well below the window in which a dictionary can be referred to.
PIECE_BYTES = 64 << 10
#: Texts larger than a dictionary are cut into pieces, and the dictionary is made of segments chosen among them.
SEGMENT_BYTES = 1 << 10
TRAINING_PIECE_BYTES = 4 << 10
#: Training takes some ten times the memory of its pieces. Longer texts give evenly spaced pieces, about as many bytes as this.
TRAINING_BYTES = 32 << 20


class SizeModel(NamedTuple):
    good: bytes
    bad: bytes
    calibration: Calibration

    def chance(self, texts: pa.LargeStringArray) -> np.ndarray:
        """For each text, the chance that it is good."""
        return self.calibration.chance(compressed_sizes(texts.to_pylist(), self.good, self.bad))


def dictionary(texts: list[str]) -> bytes:
    """All texts if they fit, or else the segments that have most in common with the rest of them."""
    data = [text.encode() for text in texts]
    total = sum(map(len, data)) + len(data)
    if total <= DICTIONARY_BYTES:
        return b"\n".join(data)
    step = -(-total // TRAINING_BYTES)
    spread = [piece for i, text in enumerate(data) for piece in spaced(pieces(text, TRAINING_PIECE_BYTES), i, step)]
    return zstandard.train_dictionary(DICTIONARY_BYTES, spread, k=SEGMENT_BYTES, d=8).as_bytes()


def spaced(items: list[bytes], start: int, step: int) -> list[bytes]:
    """Every ``step``-th item and at least one, from a place that moves with ``start``."""
    return items[start % min(step, len(items)) :: step]


def pieces(data: bytes, size: int) -> list[bytes]:
    """The data cut into consecutive pieces; at least one, which may be empty."""
    return [data[start : start + size] for start in range(0, max(1, len(data)), size)]


def compressed_sizes(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the size difference, the log of the compression ratio, and the log of the length."""
    compressors = []
    for content in (good, bad):
        trained = zstandard.ZstdCompressionDict(content) if len(content) > 8 else None
        if trained:
            trained.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_content_size=False))
    rows = np.zeros((len(texts), 3))
    for row, text in zip(rows, texts, strict=True):
        data = text.encode()
        with_good, with_bad = (sum(len(c.compress(piece)) for piece in pieces(data, PIECE_BYTES)) for c in compressors)
        least = min(with_good, with_bad)
        row[:] = (with_bad - with_good) / least, np.log(least / (len(data) + 1)), np.log(len(data) + 1)
    return rows


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SizeModel:
    """Learns from up to ``sample_rows`` documents of each value of ``labels.quality``."""
    texts, label = sample_texts(docs, labels, "quality", sample_rows)
    return fit_sizes(texts, label, sampled_from(labels, "quality", sample_rows)[label.astype(int)])


def fit_sizes(texts: list[str], label: np.ndarray, counts: np.ndarray) -> SizeModel:
    good, bad = (dictionary([t for t, y in zip(texts[::2], label[::2], strict=True) if y == value]) for value in (1, 0))
    return SizeModel(good, bad, calibrate(compressed_sizes(texts[1::2], good, bad), label[1::2], counts[1::2]))


def score_quality(docs: DataFrame, model: SizeModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every whole text."""
    return per_document(docs, "score double", lambda texts: [model.chance(texts)])


def keep_good(docs: DataFrame, model: SizeModel, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    return accepted(docs, lambda texts: model.chance(texts) >= least)
