"""Per-term and per-bucket views of the classifier's features and parameters.

These expose what the model sees as plain long tables, e.g. for inspection,
auditing or joining with other data:

* terms of each text (the model's own cleaning, tokenizing and stop-word stages);
* the bucket of each distinct term and how many texts use it;
* sparse ``(id, bucket, tf)`` term counts and ``(id, bucket, weight)`` TF-IDF weights;
* the fitted IDF table and Naive Bayes parameters;
* per-class log scores and probabilities of each text.

Counts and weights are the vectors of the model's own stages with their non-zero
entries as rows, so they need neither a shuffle nor a join.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.functions.text import SPANISH_LETTERS, text_stages
from opinari.operators import model as M


def with_terms(df: DataFrame, text_col: str = "text", letters: str = SPANISH_LETTERS,
               stop_words: list[str] | None = None, keep: tuple[str, ...] = ("terms",)
               ) -> DataFrame:
    """Add the classifier's text columns (any of clean_text, tokens, terms) to ``df``."""
    hidden = {c: f"__in_{i}" for i, c in enumerate(df.columns)}
    staged = df.select(*[F.col(f"`{c}`").alias(h) for c, h in hidden.items()],
                               F.col(f"`{text_col}`").alias("text"))
    out = PipelineModel(text_stages("text", letters, stop_words)).transform(staged)
    return out.select(*[F.col(h).alias(c) for c, h in hidden.items()], *keep)


def _entries(df: DataFrame, id_cols: list[str], vector_col: str, value: str) -> DataFrame:
    """One row per non-zero entry of a sparse vector column: ids, bucket and value.

    ``explode_outer`` plus a null filter, rather than ``explode``: for ``explode`` the
    optimizer infers a filter on the vector's size and runs the text pipeline twice per row.
    """
    vector = F.unwrap_udt(vector_col)
    pairs = F.arrays_zip(vector["indices"].alias("bucket"), vector["values"].alias("value"))
    return (df.select(*id_cols, F.explode_outer(pairs).alias("entry"))
            .where(F.col("entry").isNotNull())
            .select(*id_cols, F.col("entry.bucket").alias("bucket"),
                    F.col("entry.value").alias(value)))


def term_counts(df: DataFrame, id_cols: list[str], terms_col: str = "terms",
                num_features: int = M.NUM_FEATURES) -> DataFrame:
    """Sparse term frequencies: one row per id and non-zero bucket, ``tf`` as double."""
    counted = HashingTF(inputCol=terms_col, outputCol="__tf", numFeatures=num_features)
    return _entries(counted.transform(df), id_cols, "__tf", "tf")


def tfidf_weights(model: PipelineModel, df: DataFrame, id_cols: list[str]) -> DataFrame:
    """TF-IDF weights of ``df``'s texts: one row per id and non-zero bucket."""
    end = next(i for i, s in enumerate(model.stages) if isinstance(s, IDFModel)) + 1
    weighted = PipelineModel(model.stages[:end]).transform(df.select(*id_cols, "text"))
    return _entries(weighted, id_cols, "features", "weight")


def term_document_counts(df: DataFrame, terms_col: str = "terms",
                         num_features: int = M.NUM_FEATURES) -> DataFrame:
    """Each distinct term with its bucket and the number of rows whose terms contain it."""
    terms = df.select(F.explode_outer(F.array_distinct(terms_col)).alias("term"))
    counts = terms.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_rows")).withColumn("one", F.array("term"))
    hashed = HashingTF(inputCol="one", outputCol="tf", numFeatures=num_features).transform(counts)
    return hashed.select("term", F.unwrap_udt("tf")["indices"][0].alias("bucket"), "n_rows")


def idf_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The fitted IDF stage as one row per bucket, empty buckets included.

    The weights leave the driver as one row of arrays; Spark explodes them.
    """
    m = M.idf_model(model)
    row = ([int(d) for d in m.docFreq], [float(w) for w in m.idf.toArray()], int(m.numDocs))
    arrays = spark.createDataFrame([row], "doc_freq array<bigint>, idf array<double>, "
                                          "num_docs bigint")
    return (arrays.select(F.posexplode(F.arrays_zip("doc_freq", "idf")).alias("bucket", "v"),
                          "num_docs")
            .select(F.col("bucket").cast("int"), F.col("v.doc_freq").alias("doc_freq"),
                    F.col("v.idf").alias("idf"), "num_docs"))


def nb_parameters(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Naive Bayes priors and per-bucket log likelihoods: classes x buckets rows.

    The parameters leave the driver as one row of arrays per class; Spark explodes
    them.
    """
    nb = M.nb_model(model)
    theta = nb.theta.toArray()
    pi = nb.pi.toArray()
    rows = [(name, c, float(pi[c]), [float(x) for x in theta[c]])
            for c, name in enumerate(M.labels(model))]
    per_class = spark.createDataFrame(
        rows, "label string, label_index int, log_prior double, theta array<double>")
    return (per_class.select("label", "label_index", "log_prior",
                             F.posexplode("theta").alias("bucket", "log_likelihood"))
            .select("label", "label_index", F.col("bucket").cast("int"), "log_prior",
                    "log_likelihood"))


def class_scores(model: PipelineModel, df: DataFrame, id_cols: list[str],
                 text_col: str = "text") -> DataFrame:
    """One row per input row and class: raw (log) score, probability, winning index.

    (``posexplode_outer``: a plain ``posexplode`` would make the optimizer push an
    inferred non-empty filter into the model and score every row twice.)
    """
    scored = M.score(model, df.select(*id_cols, text_col), text_col, keep_vectors=True)
    pairs = F.arrays_zip(vector_to_array("log_scores").alias("raw_score"),
                         vector_to_array("probability").alias("probability"))
    return (scored.select(*id_cols, F.col("prediction").cast("int").alias("prediction_index"),
                          F.posexplode_outer(pairs).alias("label_index", "p"))
            .select(*id_cols, F.col("label_index").cast("int"),
                    F.col("p.raw_score").alias("raw_score"),
                    F.col("p.probability").alias("probability"), "prediction_index"))
