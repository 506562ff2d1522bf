"""Training counts: all that the classifier learns from, and small enough to keep.

Per label they hold the number of rows and, for each feature bucket, how often its terms
occur and in how many rows. Counts of two corpora add up to those of both together, and
counts of a part can be taken away again. So a saved model is updated without its old
corpus, and one pass over a corpus serves every fold of a cross-validation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.functions.text import SPANISH_LETTERS, text_stages

FOLDER = "training_counts"


@dataclass
class TrainingCounts:
    """Rows per label, and a row of counts per bucket for each label."""

    labels: list[str]
    rows: np.ndarray
    terms: np.ndarray
    documents: np.ndarray

    def _combined(self, other: TrainingCounts, sign: int) -> TrainingCounts:
        labels = list(dict.fromkeys(self.labels + other.labels))
        place = {label: i for i, label in enumerate(labels)}

        def sums(own: np.ndarray, others: np.ndarray) -> np.ndarray:
            out = np.zeros((len(labels), *own.shape[1:]))
            out[[place[x] for x in self.labels]] += own
            out[[place[x] for x in other.labels]] += sign * others
            return out

        return TrainingCounts(labels, *(sums(getattr(self, c), getattr(other, c))
                                        for c in ("rows", "terms", "documents"))).ordered()

    def __add__(self, other: TrainingCounts) -> TrainingCounts:
        return self._combined(other, 1)

    def __sub__(self, other: TrainingCounts) -> TrainingCounts:
        return self._combined(other, -1)

    def ordered(self) -> TrainingCounts:
        """Labels that have rows, in class order: by descending count, ties by label."""
        order = sorted(np.flatnonzero(self.rows > 0),
                       key=lambda i: (-self.rows[i], self.labels[i].encode("utf-16-be")))
        return TrainingCounts([self.labels[i] for i in order], self.rows[order], self.terms[order],
                              self.documents[order])


def count_parts(rows: DataFrame, part: str, num_features: int = 2048,
                letters: str = SPANISH_LETTERS, stop_words: list[str] | None = None
                ) -> dict[object, TrainingCounts]:
    """Counts of ``(text, label)`` rows, both non-null, for each value of the column ``part``."""
    stages = text_stages("text", letters, stop_words) + [
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features, binary=False)]
    sums = Summarizer.metrics("count", "sum", "numNonZeros").summary(F.col("tf")).alias("s")
    found: dict[object, list] = {}
    for r in (PipelineModel(stages).transform(rows.select("text", "label", F.col(part).alias("part")))
              .groupBy("part", "label").agg(sums).select("part", "label", "s.*").collect()):
        found.setdefault(r.part, []).append(r)
    return {key: TrainingCounts(
        [r.label for r in own], np.array([r["count"] for r in own], float),
        np.array([r["sum"].toArray() for r in own]),
        np.array([r["numNonZeros"].toArray() for r in own])).ordered() for key, own in found.items()}


def count_rows(rows: DataFrame, num_features: int = 2048, letters: str = SPANISH_LETTERS,
               stop_words: list[str] | None = None) -> TrainingCounts:
    """Counts of all ``(text, label)`` rows; of none, counts without labels."""
    parts = count_parts(rows.withColumn("all", F.lit(0)), "all", num_features, letters, stop_words)
    return parts.get(0, TrainingCounts([], np.zeros(0), *np.zeros((2, 0, num_features))))


def save_counts(counts: TrainingCounts, model_dir: str) -> None:
    """Keep the counts in the folder of the model that was made from them."""
    spark = SparkSession.getActiveSession()
    rows = [(label, int(n), t.tolist(), d.tolist()) for label, n, t, d in zip(
        counts.labels, counts.rows, counts.terms, counts.documents)]
    spark.createDataFrame(rows, "label string, n_rows long, terms array<double>, documents array<double>"
                          ).coalesce(1).write.parquet(f"{model_dir}/{FOLDER}")


def load_counts(model_dir: str) -> TrainingCounts:
    rows = SparkSession.getActiveSession().read.parquet(f"{model_dir}/{FOLDER}").collect()
    return TrainingCounts([r.label for r in rows], np.array([r.n_rows for r in rows], float),
                          np.array([r.terms for r in rows]), np.array([r.documents for r in rows])).ordered()
