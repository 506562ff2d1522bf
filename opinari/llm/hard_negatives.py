"""Mine hard negatives: rows of another label that are nearly as close to an anchor as rows
of its own.

Vectors become whole numbers. An anchor has a table for every eight dimensions with the sums
of all their 256 subsets. The other rows are kept bit by bit: a byte holds one bit of eight
dimensions' values, and looks up those dimensions' share of the inner product for that bit.
Shifting and adding the shares of all bits and bytes gives exact scores (the method of the
Four Russians).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinari.session import saved, shared_folder

#: Rows in a part, anchors in a block, and rows that are scored at a time.
PART, ANCHORS, STEP = 4096, 128, 512


def whole_numbers(vectors: pa.Array, scale: float) -> np.ndarray:
    """A row of ``floor(scale * x)`` for each vector, shorter ones filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), max(sizes.max(initial=0), 1)), np.int64)
    values = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.clip(values, -2.0 ** 62, 2.0 ** 62)
    return out


def bit_planes(values: np.ndarray) -> np.ndarray:
    """For each bit of the values (lowest first, the last one is the sign) and each eight
    dimensions, a byte per row."""
    n = max(int(values.max(initial=0)).bit_length(), int(~values.min(initial=0)).bit_length()) + 1
    return np.stack([np.packbits((values >> b & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for b in range(n)])


def subset_sums(anchors: np.ndarray, groups: int) -> np.ndarray:
    """For each eight dimensions, each subset of them (as a byte) and each anchor, the sum of
    the anchor's values there."""
    values = np.zeros((len(anchors), groups * 8), np.int64)
    used = min(anchors.shape[1], groups * 8)
    values[:, :used] = anchors[:, :used]
    sums = np.zeros((groups, 256, len(anchors)), np.int64)
    for d in range(8):
        sums[:, 1 << d:2 << d] = sums[:, :1 << d] + values[:, d::8].T[:, None]
    return sums


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The inner product of every anchor (row) with every vector (column)."""
    bits, groups, n = planes.shape
    most = float(np.abs(sums).max(initial=0)) * groups * 2.0 ** bits
    sums = sums.astype(np.int32) if most < 2 ** 31 else sums
    out = np.empty((sums.shape[2], n), np.int64)
    for a in range(0, n, STEP):
        total = 0
        for b in reversed(range(bits)):
            share = sums[0][planes[b, 0, a:a + STEP]]
            for g in range(1, groups):
                share += sums[g][planes[b, g, a:a + STEP]]
            total = -share if b == bits - 1 else (total << 1) + share
        out[:, a:a + STEP] = total.T
    return out


def first(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` largest allowed scores, of equal ones the first."""
    none = np.iinfo(np.int64).min
    left, rows, found = np.where(allowed, scores, none), np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        best = left.argmax(axis=1)
        there = left[rows, best] > none
        found.append(np.stack([rows[there], best[there]]))
        left[rows, best] = none
    return tuple(np.concatenate(found, axis=1)) if found else (rows[:0], rows[:0])


def mine_hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5,
                        n_negatives: int = 3, least: int = 50, most: int = 95, scale: float = 256,
                        id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels whose score is
    ``least`` to ``most`` per cent of the positive's.

    A score is the inner product with the anchor, of vectors whose components x count as
    ``floor(scale * x)``; equal scores are ordered by id. ``anchors`` says which rows are
    anchors; their positives are the ``n_positives`` best other rows of their label. Columns:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``.

    Ids and labels are whole numbers. Rows take no part if the id, the label, the vector or a
    component is null, or a component isn't finite. A shorter vector counts as filled up with
    zeros. Repeated rows are each found, but never for an anchor with their own id; of several
    anchors with one id, the one with the smallest label and vector counts. Scores are 64-bit
    numbers. Other columns are dropped; an empty table gives no rows.
    """
    shared_folder(vectors.sparkSession)
    rows = vectors.select(
        vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("long").alias("label"),
        vectors[vector_col].cast("array<double>").alias("vector"), anchors.alias("anchor")).where(
        "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(F.forall(
            "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    n_parts, n_blocks = -(-n // PART) or 1, -(-n_anchors // ANCHORS) or 1

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch.column("rows")[i].values
                planes = bit_planes(whole_numbers(own.field("vector"), scale))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part").slice(i, 1)] + [pa.array([x.tobytes()], pa.binary()) for x in (
                        own.field("id").to_numpy(), own.field("label").to_numpy(), planes)]
                    + [pa.array([len(planes)])], ["part", "ids", "labels", "planes", "bits"])

    # Rows are dealt out evenly, whatever their ids and labels are.
    parts = saved(rows.withColumn("part", F.monotonically_increasing_id() % n_parts).groupBy("part")
                  .agg(F.sort_array(F.collect_list(F.struct("id", "label", "vector"))).alias("rows"))
                  .mapInArrow(index, "part long, ids binary, labels binary, planes binary, bits long")
                  .repartition(n_parts, "part"))

    def scored(asked: DataFrame, positives: bool) -> DataFrame:
        """What each part of the rows has for each block of anchors."""
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    ids, labels, planes = (np.frombuffer(batch.column(c)[i].as_buffer(), t) for c, t in (
                        ("ids", np.int64), ("labels", np.int64), ("planes", np.uint8)))
                    planes = planes.reshape(batch.column("bits")[i].as_py(), -1, len(ids))
                    own = batch.column("anchors")[i].values
                    anchor, label = own.field("id").to_numpy(), own.field("label").to_numpy()
                    sums = subset_sums(whole_numbers(own.field("vector"), scale), planes.shape[1])
                    scores = inner_products(planes, sums)
                    same = label[:, None] == labels
                    if positives:
                        a, c = first(scores, same & (anchor[:, None] != ids), n_positives)
                        yield result(anchor[a], anchor[a], scores[a, c], ids[c], scores[a, c])
                        continue
                    # One row for each anchor and positive.
                    known = own.field("positives")
                    a = np.repeat(np.arange(len(anchor)), known.value_lengths().to_numpy())
                    score = known.flatten().field("score").to_numpy()
                    positive = known.flatten().field("id").to_numpy()
                    for k in range(0, len(a), ANCHORS):
                        at, limit = a[k:k + ANCHORS], score[k:k + ANCHORS, None]
                        near = scores[at]
                        r, c = first(near, ~same[at] & (near >= -(-limit * least // 100))
                                     & (near <= limit * most // 100), n_negatives)
                        yield result(anchor[at[r]], positive[k + r], score[k + r], ids[c], near[r, c])

        def result(*columns: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
        blocks = (asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"))
                  .agg(F.collect_list(F.struct(*asked.columns)).alias("anchors"))
                  .withColumn("part", F.explode(F.expr(f"sequence(0L, {n_parts - 1}L)")))
                  .repartition(n_parts, "part"))
        return parts.hint("merge").join(blocks, "part").mapInArrow(find, ", ".join(f"{c} long" for c in names))

    def ranked(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asked = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")
                                                   ).select("id", "own.*")
    positives = ranked(scored(asked, True), n_positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("positives"))
    # Merge joins keep tables that grow with the input out of the driver's memory.
    found = ranked(scored(asked.hint("merge").join(positives, "id"), False), n_negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
