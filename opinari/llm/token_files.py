"""Token ids in word-aligned binary files (Simple-8b), written and read by Spark.

A file row is a block of whole documents in order. Its ids are packed into 64-bit words:
the low four bits select how many ids the word holds and how wide each is, the other 60
bits hold them. Selector 15 escapes an id of more than 60 bits, which fills the next word.
Packing starts anew every RUN ids, and the block lists where, so that any run can be
decoded by itself and all words of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinari.llm.textbytes import flat, slices, text_rows
from opinari.llm.tokens import encoder, read_tokenizer

#: Ids in a word by selector; each is 60 // count bits wide. Selector 15 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 0])
ESCAPE = 15
RUN = 1024


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, first word of each run of RUN ids) for unsigned ids of up to 64 bits."""
    ids = ids.astype(np.uint64)
    n_runs = -(-len(ids) // RUN)
    if not n_runs:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    width = RUN + int(COUNTS[0])  # zeros behind each run, which fit any selector
    padded = np.zeros((n_runs, width), np.uint64)
    full = len(ids) // RUN
    padded[:full, :RUN] = ids[:full * RUN].reshape(full, RUN)
    padded[full:, :len(ids) - full * RUN] = ids[full * RUN:]
    flat_ids = padded.ravel()
    selector = np.full(len(flat_ids), ESCAPE, np.uint8)
    most, fits = int(flat_ids.max()), None
    for s in range(13, -1, -1):  # a fuller word fits only where the ones before fit
        count = int(COUNTS[s])
        bits = 60 // count
        if most >> bits == 0:  # as everywhere, except at the end, where no word begins
            selector[:len(flat_ids) - count + 1] = s
            continue
        if fits is None or len(fits) * count > len(flat_ids):
            wide = np.r_[0, np.cumsum(flat_ids >> np.uint64(bits) > 0, dtype=np.int32)]
            fits = np.flatnonzero(wide[count:] == wide[:-count])
        else:  # few places are left to look at
            fits = fits[fits <= len(flat_ids) - count]
            for k in range(count):
                fits = fits[flat_ids[fits + k] >> np.uint64(bits) == 0]
        if not len(fits):
            break
        selector[fits] = s
    # All runs are followed side by side, a word at a time.
    length = np.full(n_runs, RUN)
    length[-1] = len(ids) - (n_runs - 1) * RUN
    at, row, found = np.zeros(n_runs, np.int64), np.arange(n_runs), []
    steps = np.maximum(COUNTS, 1)
    while len(row):
        place = row * width + at
        found.append(place)
        at = at + steps[selector[place]]
        live = at < length[row]
        at, row = at[live], row[live]
    place = np.sort(np.concatenate(found))
    chosen = selector[place]
    escaped = chosen == ESCAPE
    target = np.arange(len(place)) + np.cumsum(escaped) - escaped
    out = np.zeros(len(place) + int(escaped.sum()), np.uint64)
    out[target] = chosen
    out[target[escaped] + 1] = flat_ids[place[escaped]]
    for s in np.unique(chosen[~escaped]):
        count, rows = int(COUNTS[s]), np.flatnonzero(chosen == s)
        word = np.zeros(len(rows), np.uint64)
        for k in range(count):
            word |= flat_ids[place[rows] + k] << np.uint64(4 + k * (60 // count))
        out[target[rows]] |= word
    return out, target[np.searchsorted(place, np.arange(n_runs) * width)]


def unpack(words: np.ndarray, run_starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that :func:`pack` packed."""
    if not n_ids:
        return np.zeros(0, np.uint64)
    selector = (words & np.uint64(15)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == ESCAPE):  # the word after an escape is an id itself
        if not raw[i]:
            raw[i + 1] = True
    counts = np.where(raw, 1, COUNTS[selector])
    run = np.zeros(len(words), np.int64)
    run[run_starts] = 1
    run = np.cumsum(run) - 1
    before = np.cumsum(counts) - counts
    place = before - before[run_starts][run] + run * RUN
    out = np.zeros(n_ids + int(COUNTS[0]), np.uint64)
    out[place[raw]] = words[raw]
    ends = np.minimum((run + 1) * RUN, n_ids)
    for s in np.unique(selector[~raw & (selector != ESCAPE)]):
        count, rows = int(COUNTS[s]), np.flatnonzero(~raw & (selector == s))
        mask = np.uint64((1 << (60 // count)) - 1)
        for k in range(count):
            kept = rows[place[rows] + k < ends[rows]]
            out[place[kept] + k] = words[kept] >> np.uint64(4 + k * (60 // count)) & mask
    return out[:n_ids]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every text's token ids, each followed by ``end_id``, as new files at ``path``.

    Documents are in ascending order of ``id_col``, nulls first; rows with equal ids stay
    single documents. A null or empty text has the end id alone. An empty table gives files
    without documents. ``tokenizer`` is the path of a tokenizers file.
    """
    definition = read_tokenizer(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = 0
        for batch in slices(batches):
            ids, ends = encoder(definition).encode(*flat(batch.column("text")))
            ids = np.insert(ids, ends[1:], end_id)
            words, starts = pack(ids)
            yield pa.RecordBatch.from_pylist([{
                "shard": batch.column("shard")[0].as_py(), "block": block, "n_ids": len(ids),
                "doc_ids": batch.column("id").to_pylist(),
                "doc_sizes": np.diff(ends) + 1, "run_starts": starts.astype("<i4").tobytes(),
                "words": words.astype("<u8").tobytes()}], schema)
            block += 1

    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    schema = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64() if kind == "bigint" else pa.string())),
        ("doc_sizes", pa.list_(pa.int64())), ("run_starts", pa.binary()), ("words", pa.binary())])
    kind = kind if kind == "bigint" else "string"
    (rows.withColumn("id", F.col("id").cast(kind))
     .repartitionByRange("id").sortWithinPartitions("id")
     .withColumn("shard", F.spark_partition_id())
     .mapInArrow(encode, f"shard int, block int, n_ids long, doc_ids array<{kind}>, "
                         "doc_sizes array<long>, run_starts binary, words binary")
     .write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids before it in all files) and
    ``ids`` as little-endian unsigned 32-bit integers, end id included."""
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (blocks.select("shard", "block", "n_ids")
              .withColumn("first", F.coalesce(F.sum("n_ids").over(in_shard), F.lit(0)))
              .join(shards, "shard")
              .select("shard", "block", (F.col("first") + F.col("shard_start")).alias("first")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {k: batch.column(k)[row] for k in batch.schema.names}
                ids = unpack(np.frombuffer(b["words"].as_buffer(), "<u8"),
                             np.frombuffer(b["run_starts"].as_buffer(), "<i4"),
                             b["n_ids"].as_py()).astype("<u4")
                ends = np.r_[0, np.cumsum(b["doc_sizes"].values.to_numpy())]
                column = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends) - 1,
                    [None, pa.py_buffer((ends * 4).astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [b["doc_ids"].values, pa.array(ends[:-1] + b["first"].as_py()),
                     column.cast(pa.binary())], ["doc_id", "start", "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.join(starts, ["shard", "block"]).mapInArrow(
        decode, f"doc_id {kind}, start long, ids binary")
