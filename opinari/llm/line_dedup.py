"""Remove passages of three or more lines, or of 50 or more words, that stand in an earlier
document already.

Every run of three consecutive lines is hashed. Of the runs that occur more than once
anywhere, all but the first are removed, by merging the words that they cover.

Runs of 50 words are treated alike, wherever they begin and however their lines are broken.
There is one at almost every word, so only some shorter runs are hashed at first, chosen by
their content in such a way that equal passages have an equal one. Runs of 50 words are only
compared if theirs occurs more than once, and they move together with it, in one row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.llm.jaccard_join import texts_at
from opinari.llm.textbytes import (WHITE_SPACE, flat, hashes, run_hashes, runs, shingles, slices,
                                   span_hashes, text_rows)
from opinari.session import saved, shared_folder

WINDOW = 3
#: Words of a passage that is removed whatever its lines are.
PASSAGE = 50
#: Words of the shorter runs that are looked up first.
ANCHOR = 15

_WORD = re.compile(r"[^\t-\r ]+")
#: What a run is looked up by: its hash, and its number of words. That is 0 for the shorter
#: runs, and WHOLE, which no text's end is beyond, for whole texts.
_KEY, WHOLE = ["h", "size"], -(1 << 30)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          by_lines: bool = True, by_words: bool = True,
                          within: bool = True) -> DataFrame:
    """All rows and columns, the text without repeated passages, and ``n_removed``, the
    number of lines that were removed or lost a part.

    The first occurrence is that of the smallest ``id_col`` (null before all), then the
    earliest place; it stays whole if only its own document repeats it. Blank lines are passed
    over when windows are formed and stay in the text; lines and runs of 50 words are compared
    without regard to the kind and amount of white space. Texts of fewer than three lines and
    50 words, null and empty texts stay as they are. Rows with equal id and text count as one
    document and are treated alike. An input column named n_removed is replaced.

    ``by_lines`` and ``by_words`` say which runs are removed, those of lines, of words or both.
    Without ``within``, runs stay that no earlier document has, though their own repeats them.
    """
    shared_folder(docs.sparkSession)
    names = [c for c in docs.columns if c.lower() != "n_removed"]
    text = F.col(f"`{text_col}`")
    texts = text_rows(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, text_hash long, h long, size int, places array<int>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            h, ends, lines = _words(batch)
            n_lines = np.diff(np.searchsorted(lines, ends))
            long = (by_lines & (n_lines >= WINDOW)) | (by_words & (np.diff(ends) >= PASSAGE))
            yield _rows(batch, ends, ends[:-1][long], batch.column("text_hash").to_numpy()[long].view(np.uint64), WHOLE)
            if by_lines:
                yield _rows(batch, ends, *_line_windows(h, ends, lines))
            if by_words:
                yield _rows(batch, ends, *anchors(h, ends), 0)

    # Most runs occur once. They are only counted, and then left out where they are found.
    found = texts.mapInArrow(find, columns)
    found = saved(found.join(_repeated(found).union(_repeated_texts(texts)), _KEY))
    spans = _later_spans(found.where("size != 0"), within)
    if by_words:
        spans = spans.union(_repeated_words(texts, found.where("size = 0"), within))
    removed = spans.groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__same")).agg(
        F.collect_set("span").alias("__spans"))

    # Only the texts that change are handed to Python.
    rows = docs.select(*(f"`{c}`" for c in names), F.xxhash64(text).alias("__text"))
    changed = F.col("__same").isNotNull()
    rest = F.arrow_udf(_without, "text string, n int")(F.when(changed, text), "__spans")
    return (rows.join(removed, F.col(f"`{id_col}`").eqNullSafe(F.col("__id"))
                      & (F.col("__text") == F.col("__same")), "left")
            .withColumn("__rest", rest)
            .select(*(F.when(changed, F.col("__rest.text")).otherwise(text).alias(c)
                      if c == text_col else F.col(f"`{c}`") for c in names),
                    F.coalesce("__rest.n", F.lit(0)).alias("n_removed")))


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word as it is written, where each text's words begin, and the first word
    of each line that isn't blank."""
    data, offsets = flat(batch.column("text"))
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    starts, stops = runs(~WHITE_SPACE[data], offsets)
    ends = np.searchsorted(starts, offsets)
    first = np.searchsorted(starts, np.flatnonzero(data == 10))
    lines = np.unique(np.r_[ends[:-1], first])
    return hashes(data, starts, stops), ends, lines[lines < len(starts)]


def _line_windows(h: np.ndarray, ends: np.ndarray, lines: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of WINDOW lines begins, its hash and its number of words."""
    stops = np.r_[lines[1:], len(h)]
    value = shingles(span_hashes(h, lines, stops), WINDOW)
    text = np.searchsorted(ends, lines, side="right")
    whole = np.flatnonzero(text[:len(value)] == text[len(lines) - len(value):])
    return lines[whole], value[whole], stops[whole + WINDOW - 1] - lines[whole]


def _rows(batch: pa.RecordBatch, ends: np.ndarray, at: np.ndarray, h: np.ndarray,
          size: np.ndarray | int) -> pa.RecordBatch:
    """One row for each text and hash, however often the text repeats itself. ``at`` are places
    in the words of all texts."""
    doc = np.searchsorted(ends, at, side="right") - 1
    order = np.lexsort((h, doc))
    doc, h, at, size = doc[order], h[order], at[order], np.broadcast_to(size, len(at))[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])][:len(doc)])
    return pa.RecordBatch.from_arrays([
        batch.column("id").take(pa.array(doc[new])), batch.column("text_hash").take(pa.array(doc[new])),
        pa.array(h[new].view(np.int64)), pa.array(size[new].astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.r_[new, len(doc)].astype(np.int32)),
                                 pa.array((at - ends[doc]).astype(np.int32)))],
        ["id", "text_hash", "h", "size", "places"])


def _repeated(found: DataFrame) -> DataFrame:
    """The runs that occur more than once, with their ``first`` place. Those of equal texts
    count once: such texts are repeated as a whole."""
    place = F.struct("id", "text_hash", F.get("places", F.lit(0)).alias("at"))
    return found.where("size >= 0").groupBy(*_KEY).agg(
        F.min(F.when(F.col("size") > 0, place)).alias("first"), F.min("text_hash").alias("low"),
        F.max("text_hash").alias("high"), F.max(F.size("places")).alias("n")
    ).where("low != high OR n > 1").select(*_KEY, "first")


def _repeated_texts(texts: DataFrame) -> DataFrame:
    """The same for whole texts, whose hash is looked up with the size WHOLE."""
    return texts.groupBy(F.col("text_hash").alias("h")).agg(
        F.min(F.struct("id", "text_hash", F.lit(0).alias("at"))).alias("first"), F.count("*").alias("n")
    ).where("n > 1").select("h", F.lit(WHOLE).alias("size"), "first")


def _later_spans(found: DataFrame, within: bool) -> DataFrame:
    """``span``: the words (counted in the text) that each run covers, but for its first
    occurrence, as the first one's number and, in the low 32 bits, that after the last."""
    same = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    size = F.abs("size")
    spans = F.transform("places", lambda at: F.when(at + F.col("n") > F.col("kept"), F.shiftleft(
        F.greatest(at, F.col("kept")).cast("long"), 32) + at + F.col("n")))
    return (found.where(F.lit(within) | ~same).withColumns({"n": size, "kept": F.when(same, F.col("first.at") + size).otherwise(0)})
            .select("id", "text_hash", F.explode(spans).alias("span")).where("span IS NOT NULL"))


def _slide(least: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``least`` (np.minimum or np.maximum) of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = least(values[:-size], values[size:])
        size *= 2
    return least(values[:len(values) - width + size], values[width - size:])


def anchors(h: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chosen runs of ANCHOR words begin, and their hashes.

    ``h`` has the words' hashes, text after text; ``ends`` says where each text begins. A run
    is chosen if it has the least hash of all in some PASSAGE words of its text.
    """
    if len(h) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    values, width = run_hashes(h, ANCHOR), PASSAGE - ANCHOR + 1
    least = _slide(np.minimum, values, width)
    last = np.repeat(ends[1:], np.diff(ends))[:len(least)]
    least[np.arange(len(least)) + PASSAGE > last] = 0
    around = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_slide(np.maximum, np.r_[around, least, around], width) == values)
    return chosen, values[chosen]


def _passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The runs of PASSAGE words whose least run of ANCHOR words begins at one of ``places``, a
    row for each such place: the hash of the shorter run, where the first long one begins, and
    the hashes of all."""
    h, ends, _ = _words(batch)
    doc = np.repeat(np.arange(batch.num_rows), batch.column("places").value_lengths().to_numpy())
    wanted = np.zeros(len(h), bool)
    wanted[batch.column("places").flatten().to_numpy() + ends[doc]] = True
    values = run_hashes(h, ANCHOR)
    least = _slide(lambda a, b: np.where(values[b] < values[a], b, a), np.arange(len(values)),
                   PASSAGE - ANCHOR + 1)
    last = np.repeat(ends[1:], np.diff(ends))[:len(least)]
    at = np.flatnonzero(wanted[least] & (np.arange(len(least)) + PASSAGE <= last))
    new = np.flatnonzero(np.diff(least[at], prepend=-1))
    doc = np.searchsorted(ends, at[new], side="right") - 1
    return pa.RecordBatch.from_arrays([
        batch.column("id").take(pa.array(doc)), batch.column("text_hash").take(pa.array(doc)),
        pa.array(values[least[at[new]]].view(np.int64)), pa.array((at[new] - ends[doc]).astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.r_[new, len(at)].astype(np.int32)),
                                 pa.array(run_hashes(h, PASSAGE)[at].view(np.int64)))],
        ["id", "text_hash", "h", "at", "runs"])


def _repeated_words(texts: DataFrame, anchored: DataFrame, within: bool) -> DataFrame:
    """The spans of later occurrences of PASSAGE words, around the runs in ``anchored``."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if pc.sum(pc.binary_length(batch.column("text"))).as_py():
                yield _passages(batch)

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first place of each run that belongs to the last shorter run, which may go on.
        known = np.zeros((4, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column("runs").value_lengths().to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            at = batch.column("at").to_numpy()[row] + np.arange(len(row)) - (np.cumsum(n) - n)[row]
            rows = np.c_[known, np.stack([
                batch.column("h").to_numpy()[row], batch.column("runs").flatten().to_numpy(),
                batch.column("text_hash").to_numpy()[row], at])]
            _, first, which = np.unique(rows[1], return_index=True, return_inverse=True)
            first = first[which]
            own = rows[2] == rows[2][first]
            start = np.maximum(rows[3], np.where(own, rows[3][first] + PASSAGE, 0))
            gone = (start < rows[3] + PASSAGE) & (first != np.arange(len(first))) & (within | ~own)
            old = known.shape[1]
            known = rows[:, (first == np.arange(len(first))) & (rows[0] == rows[0, -1])]
            # Runs that begin at one word after the other give one span.
            k = np.flatnonzero(gone[old:])
            new = np.flatnonzero(np.r_[True, (np.diff(k) != 1) | (np.diff(row[k]) != 0)][:len(k)])
            if len(k):
                ends = at[k[np.r_[new[1:], len(k)] - 1]] + PASSAGE
                spans = np.minimum.reduceat(start[old:][k], new) << 32 | ends
                took = pa.array(row[k[new]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(took), batch.column("text_hash").take(took), pa.array(spans)],
                    ["id", "text_hash", "span"])

    # Of equal texts, only the first is looked into, so that a text's hash stands for its row.
    places = anchored.groupBy("text_hash").agg(
        F.min(F.struct("id")).alias("own"), F.flatten(F.collect_set("places")).alias("places")
    ).select("own.id", "text_hash", "places")
    kind = texts.schema["id"].dataType.simpleString()
    return saved(texts_at(places, texts).select("id", "text_hash", "text", "places")
                 .mapInArrow(passages, f"id {kind}, text_hash long, h long, at int, runs array<long>")
                 .repartition("h").sortWithinPartitions("h", "id", "text_hash", "at")
                 .mapInArrow(later, f"id {kind}, text_hash long, span long"))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without some words, and how many lines were removed or cut."""
    return pa.array([text and _cut(text, own) for text, own in zip(texts.to_pylist(), spans.to_pylist())],
                    pa.struct([("text", pa.string()), ("n", pa.int32())]))


def _cut(text: str, spans: list[int]) -> dict:
    kept, n, at = [], 0, 0
    gone = bytearray(len(_WORD.findall(text)))
    for span in spans:
        start, end = span >> 32, min(span & 0xFFFFFFFF, len(gone))
        gone[start:end] = b"\1" * (end - start)
    for line in text.split("\n"):
        places = [m.span() for m in _WORD.finditer(line)]
        left = [k for k in range(len(places)) if not gone[at + k]]
        at += len(places)
        n += len(left) < len(places)
        if len(left) == len(places):
            kept.append(line)
        elif left:
            cuts = [k for k in range(1, len(left)) if left[k] != left[k - 1] + 1]
            kept.append(" ".join(line[places[left[a]][0]:places[left[b - 1]][1]]
                                 for a, b in zip([0, *cuts], [*cuts, len(left)])))
    return {"text": "\n".join(kept), "n": n}


def without_lines(rows: DataFrame, removed: DataFrame, names: list[str], id_col: str,
                  text_col: str) -> DataFrame:
    """``names`` of the rows, their texts without the removed lines, and ``n_removed``.

    ``rows`` has the text's hash as __text; ``removed`` has __id, __same (the hash) and
    __removed (line numbers), and may have more columns, which are kept.
    """
    text = F.col(f"`{text_col}`")
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__removed"))
    rest = F.array_join(F.transform(kept, lambda i: F.get(F.col("__split"), i)), "\n")
    more = [c for c in removed.columns if not c.startswith("__")]
    return (rows.join(removed, F.col(f"`{id_col}`").eqNullSafe(F.col("__id"))
                      & (F.col("__text") == F.col("__same")), "left")
            .withColumn("__split", F.when(F.col("__removed").isNotNull(), lines))
            .select(*(F.when(F.col("__removed").isNull(), text).otherwise(rest).alias(c)
                      if c == text_col else F.col(f"`{c}`") for c in names),
                    F.coalesce(F.size("__removed"), F.lit(0)).alias("n_removed"), *more))
