"""Uniform shuffle of a table into shards of exact sizes.

The input files are the partitions. A communication matrix, drawn from the
hypergeometric distribution, says how many rows of each file go to each shard. Every
row then computes its own destination: its place in a random permutation of its file
picks the shard, and its place in a second permutation of the shard is its slot. The
permutations are computed, not sorted, so no group of rows is gathered for them; the
rows move once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The matrix is sent to all tasks up to this many cells (16 bytes each); a larger one is joined.
BROADCAST_CELLS = 2_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from good + bad ones are good, for counts of any size."""
    low, high = max(0, draws - bad), min(draws, good)
    total = good + bad
    if low == high:
        return low
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = 50 + int(12 * (draws * good / total * bad / total) ** 0.5)
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    steps = np.log((good - k[1:] + 1) * (draws - k[1:] + 1) / (k[1:] * (bad - draws + k[1:])))
    weights = np.cumsum(np.r_[0.0, steps])
    sums = np.cumsum(np.exp(weights - weights.max()))
    return int(k[np.searchsorted(sums, rng.random() * sums[-1])])


def communication_matrix(counts: list[int], sizes: list[int], seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; the margins are ``counts`` and ``sizes``."""
    rng = np.random.default_rng(seed)
    left = list(sizes)
    matrix = np.zeros((len(counts), len(sizes)), np.int64)
    for i, n in enumerate(counts):
        rest = sum(left)
        for s, room in enumerate(left):
            rest -= room
            matrix[i, s] = hypergeometric(rng, room, rest, n)
            n -= matrix[i, s]
            left[s] -= int(matrix[i, s])
    return matrix


def permuted(index: Column, n: Column, *key: Column, rounds: int = 48) -> Column:
    """The place of ``index`` in a random permutation of 0 to n - 1 that ``key`` picks.

    In each round the indexes are paired by a random reflection, and a random bit per
    pair says whether the two change places.
    """
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.xxhash64(r, *key) - x, n)
        return F.when(F.xxhash64(F.greatest(x, partner), r, *key) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


def shuffle_into_shards(spark: SparkSession, path: str, n_shards: int = 16,
                        seed: int = 0) -> DataFrame:
    """Every row of the Parquet table at ``path`` with its ``shard`` and ``slot``.

    Shard sizes differ by one row at most, slots run from 0 without a gap, and the rows
    come ordered by both. Equal rows, nulls and empty texts are rows like any other; an
    empty table gives no rows. Input columns named shard or slot are replaced.
    """
    table = spark.read.parquet(path)
    metadata = table.metadataColumn("_metadata")
    file, row = metadata.getField("file_path"), metadata.getField("row_index")
    files = sorted(table.groupBy(file.alias("file")).count().toLocalIterator())
    counts = [r["count"] for r in files]
    sizes = [sum(counts) // n_shards + (s < sum(counts) % n_shards) for s in range(n_shards)]
    matrix = communication_matrix(counts, sizes, seed)
    ends, arrivals = matrix.cumsum(axis=1), matrix.cumsum(axis=0) - matrix
    # An arriving row's number in its shard is its number in the file plus this.
    shift = arrivals - (ends - matrix)
    plan = spark.createDataFrame(
        [(f.file, f["count"], e.tolist(), d.tolist()) for f, e, d in zip(files, ends, shift)],
        "__file string, __n long, __ends array<long>, __shift array<long>")
    plan = F.broadcast(plan) if matrix.size <= BROADCAST_CELLS else plan

    kept = [c for c in table.columns if c.lower() not in ("shard", "slot")]
    place = permuted(F.col("__row"), F.col("__n"), F.lit(seed), F.col("__file"))
    shard = F.size(F.filter("__ends", lambda e: e <= F.col("__place")))
    size = F.lit(sum(counts) // n_shards) + F.when(
        F.col("shard") < sum(counts) % n_shards, 1).otherwise(0)
    slot = permuted(F.col("__place") + F.get("__shift", F.col("shard")), size,
                    F.lit(seed + 1), F.col("shard"))
    return (table.select(*(table[f"`{c}`"] for c in kept), file.alias("__file"),
                         row.alias("__row"))
            .join(plan, "__file")
            .withColumn("__place", place).withColumn("shard", shard).withColumn("slot", slot)
            .select(*(f"`{c}`" for c in kept), "shard", "slot")
            .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot"))
