"""The sentiment classifier: fit, save, load and score, all with built-in MLlib stages.

The fitted model is one :class:`~pyspark.ml.PipelineModel`:

    SQLTransformer (cleaning) -> RegexTokenizer -> StopWordsRemover -> HashingTF(2048)
    -> IDF -> NaiveBayes(multinomial, smoothing 1) -> IndexToString

so a saved model scores raw text in any session, batch or streaming, with no
project code on the path. The class order comes from a ``StringIndexer`` fitted
on the labels (by descending count, ties by label) and is kept in the
``IndexToString`` stage. Internal column names are fixed (``text`` in; ``label``
for training; ``clean_text``, ``tokens``, ``terms``, ``tf``, ``features``,
``log_scores``, ``probability``, ``prediction``, ``sentiment`` out); :func:`score`
hides the caller's columns while the model runs, so they can use any names.

Fitting is one distributed aggregation of the corpus into training counts
(:mod:`opinari.operators.counts`); only those, about ``classes x buckets`` doubles, reach the
driver, where they become the model's parameters.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IDFModel, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, \
    StructType

from opinari.functions.text import SPANISH_LETTERS, text_stages
from opinari.operators.counts import TrainingCounts, count_rows, load_counts, save_counts

NUM_FEATURES = 2048

CLASS_SCHEMA = StructType([
    StructField("label", StringType(), False),
    StructField("label_index", IntegerType(), False),
    StructField("n_rows", LongType(), False),
    StructField("log_prior", DoubleType(), False),
])


def drop_incomplete(corpus: DataFrame, text_col: str = "text",
                    label_col: str = "label") -> DataFrame:
    """Corpus rows whose text and label are both present, all columns unchanged.

    Empty, blank or letter-free texts, empty labels and repeated rows are kept.
    """
    return corpus.dropna(subset=[text_col, label_col])


def training_rows(corpus: DataFrame, text_col: str = "text",
                  label_col: str = "label") -> DataFrame:
    """``(text, label)`` rows usable for training: both present, repeats kept."""
    return drop_incomplete(corpus.select(F.col(text_col).alias("text"),
                                         F.col(label_col).alias("label")))


def fit(corpus: DataFrame, text_col: str = "text", label_col: str = "label",
        num_features: int = NUM_FEATURES, letters: str = SPANISH_LETTERS,
        stop_words: list[str] | None = None, smoothing: float = 1.0,
        partitions: int | None = None) -> PipelineModel:
    """Fit the classifier on every corpus row with non-null text and label.

    Labels are taken exactly as stored. There is no hold-out. ``partitions`` deals the rows
    out to so many tasks first, for a corpus stored in fewer parts than there are cores.
    """
    rows = training_rows(corpus, text_col, label_col)
    rows = rows.repartition(partitions) if partitions else rows
    return from_counts(count_rows(rows, num_features, letters, stop_words), letters, stop_words,
                       smoothing)


def from_counts(counts: TrainingCounts, letters: str = SPANISH_LETTERS,
                stop_words: list[str] | None = None, smoothing: float = 1.0) -> PipelineModel:
    """The classifier that training on the counted rows gives."""
    if not counts.labels:
        raise ValueError("no training row has both a text and a label")
    spark = SparkSession.getActiveSession()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    n_docs, doc_freq = int(counts.rows.sum()), counts.documents.sum(axis=0)
    weights = np.log((n_docs + 1) / (doc_freq + 1))

    # The IDF stage has no other way to take known frequencies.
    buckets = len(doc_freq)
    frequencies, values = gateway.new_array(jvm.long, buckets), gateway.new_array(jvm.double, buckets)
    wrap = jvm.java.nio.ByteBuffer.wrap
    wrap(doc_freq.astype(">i8").tobytes()).asLongBuffer().get(frequencies)
    wrap(weights.astype(">f8").tobytes()).asDoubleBuffer().get(values)
    fitted = jvm.org.apache.spark.mllib.feature.IDFModel(
        jvm.org.apache.spark.mllib.linalg.Vectors.dense(values), frequencies, n_docs)
    idf = IDFModel(jvm.org.apache.spark.ml.feature.IDFModel(f"IDF_{uuid.uuid4().hex[:12]}", fitted))
    idf._resetUid(idf._java_obj.uid())
    idf.setInputCol("tf").setOutputCol("features")

    # Naive Bayes sees one row per class: the mean of its rows, with their number as weight.
    means = counts.terms * weights / counts.rows[:, None]
    classes = spark.createDataFrame(
        [(float(i), float(n), Vectors.dense(m)) for i, (n, m) in enumerate(zip(counts.rows, means))],
        ["label_index", "n_rows", "features"])
    nb = NaiveBayes(featuresCol="features", labelCol="label_index", weightCol="n_rows",
                    modelType="multinomial", smoothing=smoothing, rawPredictionCol="log_scores",
                    probabilityCol="probability", predictionCol="prediction").fit(classes)
    hashing = HashingTF(inputCol="terms", outputCol="tf", numFeatures=buckets, binary=False)
    decoder = IndexToString(inputCol="prediction", outputCol="sentiment", labels=counts.labels)
    return PipelineModel(text_stages("text", letters, stop_words) + [hashing, idf, nb, decoder])


def save(model: PipelineModel, path: str) -> None:
    """Save the model at ``path``, replacing a model saved there earlier.

    A path that holds anything but a saved model is not touched: it raises.
    """
    spark = SparkSession.getActiveSession()
    fs, hpath = _filesystem(spark, path)
    if _holds_anything(fs, hpath) and not fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "metadata")):
        raise ValueError(f"{path} holds something other than a saved model")
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def save_with_counts(counts: TrainingCounts, path: str) -> PipelineModel:
    """Save the model of the counts at ``path``, like :func:`save`, so that it can be updated."""
    model = from_counts(counts)
    save(model, path)
    save_counts(counts, path)
    return model


def update(path: str, corpus: DataFrame) -> PipelineModel:
    """Replace the model at ``path``, saved with its counts, by one that has also learned from
    ``corpus``. It equals a model trained on old and new rows together, in any order; the old
    rows aren't read."""
    return save_with_counts(load_counts(path) + count_rows(training_rows(corpus)), path)


def _stage(model: PipelineModel, kind: type):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    raise ValueError(f"model has no {kind.__name__} stage")


def labels(model: PipelineModel) -> list[str]:
    """Class labels in class-index order."""
    return list(_stage(model, IndexToString).getLabels())


def idf_model(model: PipelineModel) -> IDFModel:
    return _stage(model, IDFModel)


def nb_model(model: PipelineModel) -> NaiveBayesModel:
    return _stage(model, NaiveBayesModel)


def class_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per class: label, label_index, training rows and log prior.

    The row count is recovered exactly from the smoothed prior
    ``ln((n_c + s) / (N + C * s))`` and the document count the IDF stage kept.
    """
    names = labels(model)
    priors = nb_model(model).pi.toArray().tolist()
    smoothing = nb_model(model).getSmoothing()
    total = idf_model(model).numDocs + len(names) * smoothing
    rows = [(lab, i, int(round(math.exp(p) * total - smoothing)), float(p))
            for i, (lab, p) in enumerate(zip(names, priors))]
    return spark.createDataFrame(rows, CLASS_SCHEMA)


def score(model: PipelineModel, df: DataFrame, text_col: str = "text",
          keep_vectors: bool = False, partitions: int | None = None) -> DataFrame:
    """Score every row of a batch or streaming DataFrame.

    Returns the input columns plus ``sentiment`` and ``confidence`` (the largest
    class probability); with ``keep_vectors`` also ``log_scores``, ``probability``
    and ``prediction``. Null text scores as empty text. No Python runs per row.
    ``partitions`` deals the rows out to so many tasks first.
    """
    hidden = {c: f"__in_{i}" for i, c in enumerate(df.columns)}
    df = df.repartition(partitions) if partitions else df
    staged = df.select(*[F.col(f"`{c}`").alias(h) for c, h in hidden.items()],
                               F.col(f"`{text_col}`").cast("string").alias("text"))
    out = model.transform(staged)
    cols = [F.col(h).alias(c) for c, h in hidden.items()]
    cols += [F.col("sentiment"), confidence(F.col("probability")).alias("confidence")]
    if keep_vectors:
        cols += [F.col("log_scores"), F.col("probability"), F.col("prediction")]
    return out.select(*cols)


def confidence(probability: Column) -> Column:
    """Largest class probability; 0.0 when the vector is missing."""
    return F.coalesce(F.array_max(vector_to_array(probability)), F.lit(0.0))


def load_or_fit(path: str, corpus_factory, **fit_options) -> tuple[PipelineModel, bool]:
    """Load the model at ``path``; if nothing is there yet, fit one and save it.

    ``corpus_factory`` is called only when a fit is needed. A path that holds
    something that fails to load raises, and is left untouched. Returns the model
    and whether it was trained.
    """
    spark = SparkSession.getActiveSession()
    fs, hpath = _filesystem(spark, path)
    if _holds_anything(fs, hpath):
        return load(path), False
    model = fit(corpus_factory(), **fit_options)
    save(model, path)
    return model, True


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _holds_anything(fs, hpath) -> bool:
    """Whether ``hpath`` exists and is not an empty folder."""
    if not fs.exists(hpath):
        return False
    return not (fs.getFileStatus(hpath).isDirectory() and len(fs.listStatus(hpath)) == 0)
