"""Pack documents into training sequences, planned on counts of lengths.

The plan is a best fit over how many pieces there are of each length, so its size depends
on the sequence length and not on the number of documents. Pieces then take the planned
places by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinari.llm.textbytes import flat, slices, text_rows
from opinari.llm.tokens import encoder, read_tokenizer
from opinari.session import shared_folder


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, longest first, each in the
    sequence with the least room that takes it.

    Rows (length, first rank, first sequence, pieces per sequence, offset): from that rank
    on, pieces fill one sequence after another at that offset, side by side.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, number of them)
    rooms: list[int] = []
    plan, sequences = [], 0

    def free(size: int, first: int, n: int) -> None:
        if n and size:
            if size not in room:
                insort(rooms, size)
            room.setdefault(size, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            i = bisect_left(rooms, length)
            if i == len(rooms):
                size, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            else:
                size = rooms[i]
                first, n = room[size].pop()
                if not room[size]:
                    del room[size], rooms[i]
            each = min(size // length, left)
            used = min(n, left // each)
            plan.append((length, rank, first, each, capacity - size))
            rank += used * each
            free(size - each * length, first, used)
            free(size, first + used, n - used)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its place in a sequence of ``capacity`` ids.

    Columns: ``id_col``, ``piece``, ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``sequence_id``
    and ``offset``. A document's ids are its text's and then ``end_id``; only documents
    longer than ``capacity`` are cut. A null or empty text has the end id alone. Repeated
    rows and null ids are packed like any other; other columns are dropped; an empty table
    gives no rows. ``tokenizer`` is the path of a tokenizers file.
    """
    definition = read_tokenizer(tokenizer)
    shared_folder(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, ends = encoder(definition).encode(*flat(batch.column("text")))
            ids = np.insert(ids, ends[1:], end_id).astype("<u4")
            ends = ends + np.arange(len(ends))
            n = -(-np.diff(ends) // capacity)
            doc = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            start = piece * capacity
            length = np.minimum(np.diff(ends)[doc] - start, capacity)
            first, raw = ends[doc] + start, memoryview(ids.tobytes())
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(first, first + length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc)), *map(pa.array, (
                    piece.astype(np.int32), start, length, np.array(crc, np.int64)))], names)

    names = ["id", "piece", "start", "length", "ids_crc32"]
    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    columns = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    # The pieces are encoded once; their partitions stay as they are from here on.
    pieces = rows.mapInArrow(cut, columns).checkpoint().withColumn("part", F.spark_partition_id())

    counts = pieces.groupBy("length", "part").count()
    plan = best_fit({r.length: r.n for r in counts.groupBy("length").agg(
        F.sum("count").alias("n")).toLocalIterator()}, capacity)

    # Rank among pieces of one length: those in earlier parts, then those before in its own.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    own = Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(own) - 1)
              .join(counts.select("length", "part", F.coalesce(
                  F.sum("count").over(earlier), F.lit(0)).alias("before")), ["length", "part"])
              .select(*names, (F.col("rank") + F.col("before")).alias("rank")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((plan[:, 1], plan[:, 0])) if len(plan) else []
        slots = plan[order]
        keys = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = slots[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            nth = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 2] + nth // slot[:, 3]),
                 pa.array(slot[:, 4] + nth % slot[:, 3] * length)],
                [*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{columns}, sequence_id long, offset long"
                             ).withColumnRenamed("id", id_col)
