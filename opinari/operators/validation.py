"""How far the classifier can be trusted: cross-validation, settings, honest confidences.

Texts that clean alike are always in the same fold, so no row is predicted by a model that
has seen its text. One pass counts the corpus per fold; each fold's model comes from the
counts of all others.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinari.functions.text import clean_text
from opinari.operators import model as M
from opinari.operators.counts import TrainingCounts, count_parts
from opinari.operators.features import with_terms


def with_folds(corpus: DataFrame, folds: int = 5) -> DataFrame:
    """The training rows with their ``fold``, a checksum of the cleaned text."""
    fold = F.crc32(clean_text("text").cast("binary")) % folds
    return M.training_rows(corpus).withColumn("fold", fold)


def predicted(rows: DataFrame, counts: dict[object, TrainingCounts], smoothing: float = 1.0
              ) -> DataFrame:
    """Each row of :func:`with_folds` with the ``sentiment`` and ``confidence`` that the model of
    the other folds gives it. ``counts`` are those of each fold."""
    everything = reduce(TrainingCounts.__add__, counts.values())
    scored = [M.score(M.from_counts(everything - own, smoothing=smoothing), rows.where(F.col("fold") == fold))
              for fold, own in sorted(counts.items())]
    return reduce(DataFrame.union, scored)


def cross_validated(corpus: DataFrame, folds: int = 5) -> DataFrame:
    """All training rows as :func:`predicted`."""
    rows = with_folds(corpus, folds)
    return predicted(rows, count_parts(rows, "fold"))


def compare_settings(corpus: DataFrame, buckets: Sequence[int], smoothings: Sequence[float],
                     folds: int = 5) -> list[tuple[int, float, int, int]]:
    """``(buckets, smoothing, right predictions, rows)`` of every combination, the best first;
    of equally good ones that with fewer buckets, then with less smoothing."""
    rows = with_folds(corpus, folds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = []
        for size in buckets:
            counts = count_parts(rows, "fold", size)
            scored = reduce(DataFrame.union, [
                predicted(rows, counts, s).select(F.lit(float(s)).alias("s"), "label", "sentiment")
                for s in smoothings])
            found += [(size, r.s, r.right, r.n) for r in scored.groupBy("s").agg(
                F.count_if(F.col("label") == F.col("sentiment")).alias("right"),
                F.count("*").alias("n")).collect()]
    finally:
        rows.unpersist()
    return sorted(found, key=lambda r: (-r[2], r[0], r[1]))


def rounded(confidence: str) -> Column:
    return F.round(confidence, 6)


def calibration_curve(scored: DataFrame) -> IsotonicRegressionModel:
    """How often predictions are right at each confidence: the non-decreasing curve with the least
    squared error over rows with ``label``, ``sentiment`` and ``confidence``.

    Rows of equal confidence (to 6 decimals) are combined first, so there are a million at most.
    """
    right = (F.col("label") == F.col("sentiment")).cast("double")
    points = scored.groupBy(rounded("confidence").alias("confidence")).agg(
        F.avg(right).alias("right"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(featuresCol="confidence", labelCol="right", weightCol="n",
                              predictionCol="calibrated").fit(points)


def with_calibrated(curve: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    """Add ``calibrated``, the curve's value at each row's confidence."""
    return (curve.setFeaturesCol("__rounded")
            .transform(scored.withColumn("__rounded", rounded("confidence"))).drop("__rounded"))


def least_sure(model: PipelineModel, log: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """The ``k`` logged texts whose two likeliest labels are closest, for annotators to label next.

    Texts that clean alike are one text, shown as it was logged first. Those without any term
    and those that the corpus has a label for are left out. Columns: ``position``, ``text``, ``n``
    (times logged), ``sentiment`` and ``margin`` (between the two probabilities, to 6 decimals);
    equal margins are ordered by ``n``, largest first, then by cleaned text.
    """
    first = F.min_by("text", F.struct("scored_at", "prediction_id"))
    texts = (log.withColumn("clean", clean_text("text")).groupBy("clean")
             .agg(first.alias("text"), F.count("*").alias("n")))
    known = corpus.where("label IS NOT NULL").select(clean_text("text").alias("clean"))
    terms = with_terms(texts.join(known, "clean", "left_anti")).where(F.size("terms") > 0).drop("terms")
    chance = F.sort_array(vector_to_array("probability"), asc=False)
    margin = F.round(F.get(chance, F.lit(0)) - F.coalesce(F.get(chance, F.lit(1)), F.lit(0.0)), 6)
    order = ["margin", F.desc("n"), "clean"]
    chosen = (M.score(model, terms, keep_vectors=True).withColumn("margin", margin)
              .select("clean", "text", "n", "sentiment", "margin").orderBy(*order).limit(k))
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    return chosen.select(position.alias("position"), "text", "n", "sentiment", "margin")
