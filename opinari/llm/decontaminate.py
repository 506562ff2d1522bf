"""Find benchmark passages in documents with suffix arrays over the documents' words.

Each task builds suffix arrays of its documents, slice by slice, and looks up every
suffix of every benchmark item by binary search, word by word. That gives all places of
each benchmark window and the longest verbatim match of any length. The benchmark travels
to the tasks in blocks, so its size is not limited by one message.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.llm.textbytes import NOT_ALPHANUMERIC, flat, slices, text_rows, words

#: Words of benchmark text in a block.
BLOCK_WORDS = 1_000_000


def suffix_array(values: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes in the order of their first ``depth`` values.

    ``values`` are counts from 0. Only suffixes that are still equal are sorted again, each
    time on twice as many values.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    rank = np.searchsorted(values[order], values)
    known = 1
    place = np.arange(n)
    while known < depth:
        group = rank[order[place]]
        same = np.zeros(len(place) + 1, bool)
        same[1:-1] = group[1:] == group[:-1]
        place = place[same[1:] | same[:-1]]
        if not len(place):
            break
        tied = order[place]
        after = np.where(tied + known < n, rank[np.minimum(tied + known, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + after
        by = np.argsort(key, kind="stable")
        order[place], key = tied[by], key[by]
        first = np.r_[True, key[1:] != key[:-1]]
        rank[order[place]] = place[np.maximum.accumulate(np.where(first, np.arange(len(by)), 0))]
        known *= 2
    return order


def _bound(values: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray,
           depth: int, wanted: np.ndarray) -> np.ndarray:
    """First place in order[low:high] whose value at ``depth`` is ``wanted`` or more."""
    low, high = low.copy(), high.copy()
    while (live := low < high).any():
        middle = (low + high) // 2
        at = order[np.minimum(middle, len(order) - 1)] + depth
        less = live & (values[np.minimum(at, len(values) - 1)] < wanted)
        low = np.where(less, middle + 1, low)
        high = np.where(live & ~less, middle, high)
    return low


def _matches(values: np.ndarray, order: np.ndarray, items: np.ndarray, ends: np.ndarray,
             window: np.ndarray) -> tuple[np.ndarray, ...]:
    """Look up each item position's suffix: (low, high) of the places that match its
    ``window`` words, and (length, place) of its longest match."""
    n = len(items)
    low, high = np.zeros(n, np.int64), np.full(n, len(order))
    found = np.zeros((2, n), np.int64)
    longest = np.zeros((2, n), np.int64)
    live, depth = np.arange(n), 0
    while True:
        live = live[live + depth < ends[live]]
        live = live[items[live + depth] >= 0]
        wanted = items[live + depth]
        a = _bound(values, order, low[live], high[live], depth, wanted)
        b = _bound(values, order, a, high[live], depth, wanted + 1)
        live, a, b = live[a < b], a[a < b], b[a < b]
        if not len(live):
            return *found, *longest
        low[live], high[live] = a, b
        depth += 1
        longest[0, live], longest[1, live] = depth, order[a]
        whole = window[live] == depth
        found[0, live[whole]], found[1, live[whole]] = a[whole], b[whole]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                        id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                        item_text_col: str = "text") -> DataFrame:
    """Per document what it shares with the benchmark, word for word.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z
    in lower case. A window is ``window`` consecutive words of an item, or a shorter item
    whole. Columns: ``id_col``, ``n_words``, ``hits`` (merged stretches of words, as start
    and end, that lie in occurrences of windows), ``items`` (ids, as sorted strings, of the
    items with such windows) and ``longest`` (length, start and item of the longest match of
    any length). Null or empty texts have no words and no matches, items without words or
    without an id are not looked for; repeated rows are rows like any other; other columns are
    dropped; an empty table on either side gives no rows or no matches.
    """
    spark = docs.sparkSession
    blocks, names, texts, size = [], [], [], 0
    items = benchmark.select(F.col(item_id_col).cast("string"), F.col(item_text_col)).where(
        F.col(item_id_col).isNotNull())

    def add_block() -> None:
        h, ends = words(*flat(pa.array(texts, pa.string())), NOT_ALPHANUMERIC)
        blocks.append(spark.sparkContext.broadcast((list(names), h, ends)))
        names.clear()
        texts.clear()

    for name, text in items.toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text or "") // 5
        if size > BLOCK_WORDS:
            add_block()
            size = 0
    if names:
        add_block()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            h, starts = words(*flat(batch.column("text")), NOT_ALPHANUMERIC)
            n_words = np.diff(starts)
            # A gap after each document, which no item word equals.
            gaps = np.arange(len(n_words)) + starts[1:]
            distinct, ranks = np.unique(h, return_inverse=True)
            values = np.zeros(len(h) + len(gaps), np.int64)
            inner = np.ones(len(values), bool)
            inner[gaps] = False
            values[inner] = ranks + 1
            begins = starts[:-1] + np.arange(len(n_words))
            covered = np.zeros(len(values) + 1, np.int64)
            shared: list[set[str]] = [set() for _ in n_words]
            best: list[tuple[int, int, str] | None] = [None] * len(n_words)
            order, sorted_to = None, 0
            for block in blocks:
                names, item_words, item_starts = block.value
                if not len(item_words) or not len(h):
                    continue
                at = np.minimum(np.searchsorted(distinct, item_words), len(distinct) - 1)
                wanted = np.where(distinct[at] == item_words, at + 1, -1)
                sizes = np.diff(item_starts)
                item = np.repeat(np.arange(len(names)), sizes)
                if order is None or sizes.max() > sorted_to:
                    sorted_to = int(sizes.max())
                    order = suffix_array(values, sorted_to)
                length = np.minimum(sizes, window)[item]
                low, high, longest, place = _matches(
                    values, order, wanted, item_starts[1:][item], length)
                hit = np.flatnonzero(high > low)
                count = (high - low)[hit]
                source = np.repeat(hit, count)
                where = order[np.repeat(low[hit] - np.cumsum(count) + count, count)
                              + np.arange(count.sum())]
                np.add.at(covered, where, 1)
                np.add.at(covered, where + length[source], -1)
                doc = np.searchsorted(begins, where, side="right") - 1
                for d, i in np.unique(np.c_[doc, item[source]], axis=0).tolist():
                    shared[d].add(names[i])
                doc = np.searchsorted(begins, place, side="right") - 1
                for j in np.lexsort((place, -longest)):
                    if longest[j] < window:
                        break
                    d = int(doc[j])
                    if best[d] is None or longest[j] > best[d][0]:
                        best[d] = (int(longest[j]), int(place[j] - begins[d]), names[item[j]])
            inside = np.r_[False, np.cumsum(covered) > 0]
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            doc = np.searchsorted(begins, edges[::2], side="right") - 1
            hits: list[list[dict]] = [[] for _ in n_words]
            for d, a, b in zip(doc.tolist(), edges[::2].tolist(), edges[1::2].tolist()):
                hits[d].append({"start": a - int(begins[d]), "end": b - int(begins[d])})
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(n_words.astype(np.int64)), pa.array(hits, _HITS),
                pa.array([sorted(s) for s in shared], pa.list_(pa.string())),
                pa.array([b and dict(zip(("length", "start", "item"), b)) for b in best], _LONGEST)],
                ["id", "n_words", "hits", "items", "longest"])

    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        search, f"id {kind}, n_words long, hits array<struct<start:long,end:long>>, "
                "items array<string>, longest struct<length:long,start:long,item:string>"
    ).withColumnRenamed("id", id_col)


_HITS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_LONGEST = pa.struct([("length", pa.int64()), ("start", pa.int64()), ("item", pa.string())])


def with_contamination(matches: DataFrame, least_share: int = 20) -> DataFrame:
    """Add ``n_hit`` (words in ``hits``) and ``contaminated``: at least one word in
    ``least_share`` is hit."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return matches.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words")))
