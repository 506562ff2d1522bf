"""Vectorised work on Arrow text columns: texts as one byte array, words as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 18
#: Rows that Spark hands to Python at a time; thousands of whole texts would take much memory.
BATCH_ROWS = 500

#: Byte values A to Z as a to z, all others as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def small_batches(spark: SparkSession) -> None:
    """Lower the session's number of rows in an Arrow batch to BATCH_ROWS if it is larger."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns as ``id`` and ``text``, to be handed to Python in small batches."""
    small_batches(docs.sparkSession)
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part's texts take about SLICE_BYTES; a longer text is
    a part of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each text begins (one more entry than
    texts). Null counts as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            p = np.full(max(n, SLICE_BYTES + 1), base)
            p[0] = 1
            _powers[i] = np.cumprod(p, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def runs(inside: np.ndarray, offsets: np.ndarray, cut: np.ndarray | None = None
         ) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes marked ``inside``; runs end with their text and
    before each byte marked in ``cut``."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    if cut is not None:
        edge[:-1] |= cut
    starts = np.flatnonzero(inside & (edge[:-1] | np.r_[True, ~inside[:-1]]))
    return starts, np.flatnonzero(inside & (edge[1:] | np.r_[~inside[1:], True])) + 1


def hashes(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes."""
    power, inverse = _power(len(low))
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum(_VALUES[low] * power, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word with A-Z in lower case, and where each text's words begin.

    ``separator`` says for each byte value whether it ends a word.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    low = LOWER[data]
    starts, ends = runs(~separator[low], offsets)
    return hashes(low, starts, ends), np.searchsorted(starts, offsets)


def shingles(h: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of k consecutive entries."""
    n = max(len(h) - k + 1, 0)
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = mix(out * np.uint64(0xA0761D6478BD642F) + h[i:i + n])
    return out


def span_hashes(h: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of entries, whatever its length."""
    power, inverse = _power(len(h) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(h * power[:-1], dtype=np.uint64)]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def run_hashes(h: np.ndarray, k: int) -> np.ndarray:
    """Like shingles, with other hashes, in a time that does not grow with k."""
    power, inverse = _power(len(h))
    sums = np.r_[np.uint64(0), np.cumsum(h * power, dtype=np.uint64)]
    return mix((sums[k:] - sums[:-k]) * inverse[:max(len(h) - k + 1, 0)])
