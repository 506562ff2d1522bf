"""Remove paragraphs that stand, exactly or nearly, in an earlier document.

Paragraphs get MinHash signatures, cut into bands that are tuned for high recall. Those that
collide in a band are compared exactly, by the Jaccard similarity of their word n-grams, and
of every connected group of alike paragraphs those in the first one's document stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinari.llm.jaccard_join import linked_sets, ngram_sets, sketches, texts_at, wide_bitmaps
from opinari.llm.line_dedup import without_lines
from opinari.llm.textbytes import WHITE_SPACE, flat, mix, slices, text_rows, words
from opinari.session import saved, shared_folder

#: MinHashes in a band.
BAND_ROWS = 3


def bands_for(percent: int, recall: float) -> int:
    """Bands with which a pair of just that similarity collides with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** BAND_ROWS))


def band_keys(grams: np.ndarray, ends: np.ndarray, bands: int) -> np.ndarray:
    """A row of band keys for each set; no set may be empty."""
    keys = np.zeros((len(ends) - 1, bands), np.uint64)
    for band in range(bands):
        for row in range(BAND_ROWS):
            salt = np.uint64(0x9E3779B97F4A7C15 * (band * BAND_ROWS + row + 1) % (1 << 64))
            least = np.minimum.reduceat(mix(grams ^ salt), ends[:-1]) if len(keys) else 0
            keys[:, band] = mix(keys[:, band] * np.uint64(0xA0761D6478BD642F) + least)
        keys[:, band] += np.uint64(band)
    return keys


def remove_repeated_paragraphs(docs: DataFrame, n: int = 5, percent: int = 80,
                               least_words: int = 20, recall: float = 0.99,
                               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, the text without repeated paragraphs, and two more columns:
    ``n_removed`` lines, and ``kept_in``, the ids of the documents that keep their like.

    Paragraphs are lines of at least ``least_words`` words, and all shorter ones between two of
    them together, if they have as many. What is shorter still, null and empty texts stay as they
    are, and so do paragraphs that only their own document repeats. The first document is that of
    the smallest id (null before all); null ids aren't listed. Rows with equal id and text count
    as one document and are treated alike. Input columns with the new names are replaced.
    """
    shared_folder(docs.sparkSession)
    names = [c for c in docs.columns if c.lower() not in ("n_removed", "kept_in")]
    rows = docs.select(*(f"`{c}`" for c in names), F.xxhash64(f"`{text_col}`").alias("__text"))
    texts = text_rows(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    bands, counts = bands_for(percent, recall), np.zeros(1 << 16, np.int64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = flat(batch.column("text"))
            breaks = np.flatnonzero(data == 10) + 1
            starts = np.sort(np.r_[offsets[:-1], breaks])
            h, ends = words(data, np.r_[starts, len(data)], WHITE_SPACE)
            # Places of equal start are empty texts; the last of them is the one with words.
            doc = np.searchsorted(offsets[:-1], starts, side="right") - 1
            line = np.arange(len(starts)) - np.searchsorted(starts, offsets[:-1][doc], side="right") + 1
            # Short lines that follow one another are one paragraph.
            short = np.diff(ends) < least_words
            joined = short[1:] & short[:-1] & (doc[1:] == doc[:-1])
            first = np.flatnonzero(np.r_[True, ~joined][:len(starts)])
            last = np.r_[first[1:], len(starts)] - 1
            n_words = ends[last + 1] - ends[first]
            long = first[n_words >= least_words]
            last, n_words = last[n_words >= least_words], n_words[n_words >= least_words]
            inside = np.zeros(len(h) + 1, np.int64)
            np.add.at(inside, ends[long], 1)
            np.add.at(inside, ends[last + 1], -1)
            h = h[np.cumsum(inside)[:-1] > 0]
            grams, ends = ngram_sets(h, np.r_[0, np.cumsum(n_words)], n, counts)
            node, bitmaps = sketches(grams, ends, parts=4)
            keys = band_keys(grams, ends, bands)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(doc[long])),
                batch.column("text_hash").take(pa.array(doc[long])),
                pa.array(line[long].astype(np.int32)), pa.array(line[last].astype(np.int32)),
                pa.array(np.diff(ends)), pa.array(node),
                pa.array(bitmaps, pa.binary()), pa.array(wide_bitmaps(grams, ends, parts=4), pa.binary()),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(node) + 1, dtype=np.int32) * bands),
                    pa.array(keys.ravel().view(np.int64)))],
                ["id", "text_hash", "line", "last", "n", "node", "bits", "wide", "grams"])

    kind = texts.schema["id"].dataType.simpleString()
    found = saved(texts.mapInArrow(sketch, f"id {kind}, text_hash long, line int, last int, n long, node long, "
                                           "bits binary, wide binary, grams array<long>"))
    sets = saved(found.dropDuplicates(["node"]))

    def texts_of(rows: DataFrame) -> DataFrame:
        places = rows.join(sets.select("node", "id", "text_hash", "line", "last"), "node")
        own = F.slice(F.split("text", "\n"), F.col("line") + 1, F.col("last") - F.col("line") + 1)
        return texts_at(places, texts).withColumn("text", F.array_join(own, "\n"))

    keys = sets.select("node", F.lit(0).alias("place"), F.explode("grams").alias("gram"))
    parts = linked_sets(keys, sets.select("node", "n", "bits", "wide"), texts_of, n, percent)

    place = F.struct("id", "text_hash")
    placed = found.select("id", "text_hash", "line", "last", "node").join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    first = placed.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("n")
                                            ).where("n > 1").drop("n")
    removed = (placed.join(first, "component").where(~place.eqNullSafe(F.col("first")))
               .groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__same"))
               .agg(F.flatten(F.collect_set(F.sequence("line", "last"))).alias("__removed"),
                    F.sort_array(F.collect_set("first.id")).alias("kept_in")))
    return without_lines(rows, removed, names, id_col, text_col)
