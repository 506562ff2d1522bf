"""Fingerprints of documents that stay alike when a part of the text changes.

Every run of WINDOW bytes is ranked by how rare its entropy is in the whole corpus. Where one
has the best rank among its neighbours it becomes a feature of the text, so equal passages
give equal features wherever they stand. Features go into small Bloom filters, and as many
filters are chained as the text needs. Two texts are as alike as the bits that their filters
have in common, beyond those that chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.llm.textbytes import flat, hashes, slices, small_batches

WINDOW = 12
#: A feature's rank is the best among so many windows before and after it.
AROUND = 4
#: Bits of a filter, features that it takes, and bits that each of them sets.
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5


def padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, zeros after each text, where each text begins, and which bytes are text.

    The zeros let a window begin at each text's every byte and keep texts apart.
    """
    data, offsets = flat(texts)
    sizes, gap = np.diff(offsets), WINDOW + AROUND
    place = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes) * gap
    out = np.zeros(len(data) + len(sizes) * gap, np.uint8)
    inside = np.zeros(len(out), bool)
    out[place], inside[place] = data, True
    return out, offsets + np.arange(len(offsets)) * gap, inside


def equal_pairs(data: np.ndarray) -> np.ndarray:
    """For each run of WINDOW bytes, how many pairs of its bytes are equal.

    That stands for the run's entropy (of the second order, the negative logarithm of the
    chance that two of its bytes are equal): the fewer pairs, the more entropy.
    """
    before, after = np.zeros((2, len(data)), np.uint8)  # equal bytes less than WINDOW away
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    change = before[WINDOW - 1:].astype(np.int32)
    change[0] = sum(np.count_nonzero(data[k + 1:WINDOW] == data[k]) for k in range(WINDOW))
    change[1:] -= after[:len(change) - 1]
    return np.cumsum(change)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def features(texts: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' features in their order, and where each text's begin."""
    data, starts, inside = padded(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    at = np.arange(len(data) - WINDOW + 1)
    h = hashes(data, at, at + WINDOW)
    # Windows of equal rank are told apart by their hashes, so by nothing but their bytes.
    order = ranks[equal_pairs(data)].astype(np.uint64) << np.uint64(56) | h >> np.uint64(8)
    order[~inside[:len(order)]] = np.iinfo(np.uint64).max
    edge = np.full(AROUND, np.iinfo(np.uint64).max)
    best = _least(np.r_[edge, order, edge], 2 * AROUND + 1)
    chosen = np.flatnonzero((order == best) & inside[:len(order)])
    return h[chosen], np.searchsorted(chosen, starts)


def filters(h: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Each text's chained filters; a text without features has none."""
    counts = np.diff(starts)
    n = -(-counts // FILTER_FEATURES)
    ends = np.r_[0, np.cumsum(n)]
    text = np.repeat(np.arange(len(counts)), counts)
    which = ends[:-1][text] + (np.arange(len(h)) - starts[:-1][text]) // FILTER_FEATURES
    bits = np.zeros((ends[-1], FILTER_BITS), np.uint8)
    for k in range(FEATURE_BITS):
        bits[which, (h >> np.uint64(12 * k)) % np.uint64(FILTER_BITS)] = 1
    data, size = np.packbits(bits, axis=1).tobytes(), FILTER_BITS // 8
    return [data[a * size:b * size] for a, b in zip(ends, ends[1:])]


def alike(a: bytes, b: bytes) -> float:
    """How much of the smaller chain of filters the other one has, from 0 to 1."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.frombuffer(f, np.uint64).reshape(-1, FILTER_BITS // 64) for f in (a, b))
    n, m = (np.bitwise_count(f).sum(axis=1, dtype=np.int64) for f in (x, y))
    if (m.sum(), b) < (n.sum(), a):
        x, y, n, m = y, x, m, n
    score = 0.0
    for own, size in zip(x, n):
        common = np.bitwise_count(own & y).sum(axis=1, dtype=np.int64)
        chance = size * m / FILTER_BITS
        score += size * max(((common - chance) / np.maximum(np.minimum(size, m) - chance, 1)).max(), 0)
    return min(float(score / n.sum()), 1.0)


def entropy_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Ranks of the windows' numbers of equal pairs, 0 for the one that is rarest in all texts."""
    small_batches(docs.sparkSession)
    most = WINDOW * (WINDOW - 1) // 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(most + 1, np.int64)
        for batch in slices(batches):
            data, _, inside = padded(batch.column("text"))
            total += np.bincount(equal_pairs(data)[inside[:len(data) - WINDOW + 1]], minlength=most + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(most + 1)), pa.array(total)], ["pairs", "n"])

    counts = np.zeros(most + 1, np.int64)
    for r in docs.select(docs[text_col].alias("text")).mapInArrow(count, "pairs long, n long").groupBy(
            "pairs").agg(F.sum("n").alias("n")).collect():
        counts[r.pairs] = r.n
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable")


def fingerprint_function(ranks: np.ndarray) -> Callable:
    """A function from a text column to its fingerprints, strings that depend on nothing but the
    text and ``ranks`` (see ``entropy_ranks``). Null and empty texts have an empty one."""
    def fingerprint(texts: pa.Array) -> pa.Array:
        out: list[str] = []
        for part in slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
            out += [base64.b64encode(f).decode() for f in filters(*features(part.column("text"), ranks))]
        return pa.array(out, pa.string())

    return F.arrow_udf(fingerprint, "string")


def likeness_function() -> Callable:
    """A function from two columns of fingerprints to their likeness: 1 for equal ones (so for
    two empty ones), 0 for those with no more in common than by chance. Null counts as empty."""
    def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([alike(base64.b64decode(x or ""), base64.b64decode(y or ""))
                         for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return F.arrow_udf(likeness, "double")
