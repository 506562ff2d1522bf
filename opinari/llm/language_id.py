"""Language identification by the nearest of several centroids per language.

A text is a unit vector of TF-IDF weights of its hashed letter trigrams. Training groups
each language's sample into a few clusters and keeps their centres; a text gets the
language of the centre with the largest cosine, and is rejected if even that one is
farther away than texts of its language are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinari.llm.textbytes import LOWER, flat, slices, small_batches

BUCKETS = 4096
#: Rows of a batch that are held as full vectors at a time.
ROWS = 256
UNKNOWN = "und"


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of counts of each text's hashed trigrams of letters and gaps, ROWS at a time."""
    letter = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
    data, offsets = flat(texts)
    code = np.where(letter[data], LOWER[data], 32).astype(np.uint32)
    mixed = np.zeros(len(code), np.uint32)  # of each byte and the two before it
    for back, factor in enumerate((0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)):
        mixed[back:] += code[:len(code) - back] * np.uint32(factor)
    mixed ^= mixed >> np.uint32(15)
    bucket = (mixed * np.uint32(0x2C1B3C6D) >> np.uint32(20)).astype(np.int64)
    gap = (code[1:] == 32) & (code[:-1] == 32)  # a run of gaps counts once
    for a in range(0, len(offsets) - 1, ROWS):
        ends = offsets[a:a + ROWS + 1]
        row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        kept = np.ones(len(row), bool)
        inner = np.arange(ends[0], ends[-1])
        kept[inner < ends[row] + 2] = False
        kept[inner > 0] &= ~gap[inner[inner > 0] - 1]
        yield np.bincount((row * BUCKETS + bucket[ends[0]:ends[-1]])[kept],
                          minlength=(len(ends) - 1) * BUCKETS).reshape(-1, BUCKETS)


def unit_rows(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Counts as TF-IDF rows of length 1; a row without counts stays zero."""
    weights = np.sqrt(counts, dtype=np.float32) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def clusters(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of length 1 of up to ``k`` groups of rows, by spherical k-means. Each first
    centre is the row farthest from those before."""
    centres = [rows.mean(axis=0)]
    for _ in range(min(k, len(rows)) - 1):
        centres.append(rows[np.argmin((rows @ np.array(centres).T).max(axis=1))])
    centres = np.array(centres)
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.array([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


@dataclass
class LanguageModel:
    """Centres with their languages, and the least cosine at which each still counts."""
    languages: list[str]
    centres: np.ndarray
    limits: np.ndarray
    idf: np.ndarray


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        per_language: int = 600, centres: int = 4) -> LanguageModel:
    """Learn from about ``per_language`` different texts of each language, picked by hash, or from
    all if there are fewer.

    Rows without a text or a language are left out. A limit is a third of the cosine to their own
    language's centres that all but one in a hundred of the sample's texts exceed. A model without any labelled text
    finds every text undetermined and rejects only those without letters.
    """
    small_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang IS NOT NULL AND text IS NOT NULL").where(has_letter(F.col("text")))
    different = F.approx_count_distinct(F.xxhash64("text"))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(different.alias("n")).toLocalIterator()}
    if not counts:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS), np.float32), np.zeros(1),
                             np.ones(BUCKETS, np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (
        lang, per_language / max(n, 1))))[F.col("lang")]
    sample = rows.where(F.pmod(F.xxhash64("text", F.lit(11)), F.lit(1 << 30)) / (1 << 30) < share
                        ).dropDuplicates(["lang", "text"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            done = 0
            for part in trigram_counts(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(done, len(part)),
                     pa.array([r.tobytes() for r in part.astype(np.float32)], pa.binary())],
                    ["lang", "counts"])
                done += len(part)

    def matrix(group: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(group["counts"]), np.float32).reshape(-1, BUCKETS)

    def seen(group: pd.DataFrame) -> pd.DataFrame:
        share_with = (matrix(group) > 0).mean(axis=0)
        return pd.DataFrame({"lang": group["lang"][:1], "seen": [share_with.tobytes()]})

    features = sample.mapInArrow(vectors, "lang string, counts binary").persist()
    try:
        found = features.groupBy("lang").applyInPandas(seen, "lang string, seen binary").collect()
        rate = np.mean([np.frombuffer(r.seen) for r in found], axis=0)
        idf = (np.log(1 / (rate + 1e-3)) + 0.1).astype(np.float32)

        def centre(group: pd.DataFrame) -> pd.DataFrame:
            units = unit_rows(matrix(group), idf)
            own = clusters(units, centres)
            return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.tobytes() for c in own],
                                 "least": float(np.quantile((units @ own.T).max(axis=1), 0.01))})

        found = features.groupBy("lang").applyInPandas(
            centre, "lang string, centre binary, least double").collect()
    finally:
        features.unpersist()
    found.sort(key=lambda r: (r.lang, r.centre))
    return LanguageModel([r.lang for r in found],
                         np.array([np.frombuffer(r.centre, np.float32) for r in found]),
                         np.array([r.least / 3 for r in found]), idf)


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; null counts as no."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Only the text decides. A text that is null, empty or without a letter is ``und`` with
    score 0 and rejected. Equal texts get equal results; among equally near centres the
    first language by name wins. Input columns with the new names are replaced.
    """
    small_batches(docs.sparkSession)
    new = ("lang_pred", "score", "rejected")
    rows = docs.select(*(f"`{c}`" for c in docs.columns if c.lower() not in new))

    def nearest(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, letters in columns:
            out = []
            batch = pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.large_string(), from_pandas=True)], ["text"])
            for part in slices([batch]):
                for counts in trigram_counts(part.column("text")):
                    cosine = unit_rows(counts, model.idf) @ model.centres.T
                    best = cosine.argmax(axis=1)
                    out.append(np.c_[best, cosine[np.arange(len(best)), best]])
            best, score = np.concatenate(out).T if out else np.zeros((2, 0))
            best, known = best.astype(int), letters.to_numpy(bool)
            yield pd.DataFrame({
                "lang_pred": np.where(known, np.array(model.languages, object)[best], UNKNOWN),
                "score": np.where(known, np.clip(score, 0, 1), 0.0),
                "rejected": ~known | (score < model.limits[best])})

    classify = F.pandas_udf(nearest, "lang_pred string, score double, rejected boolean")
    text = F.col(f"`{text_col}`")
    return (rows.withColumn("__found", classify(text, has_letter(text)))
            .select(*(f"`{c}`" for c in rows.columns), *(F.col("__found")[c].alias(c) for c in new)))
