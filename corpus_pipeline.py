"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return
documents with the columns that they got. ``run`` writes every stage's result before the
next one reads it, so that a stage which is cut short can be repeated from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm import decontaminate, jaccard_join, language_id, line_dedup, packing
from opinari.llm.jobs import vocabulary, with_true_length
from opinari.session import freed_shuffles, new_folder, saved


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language, and fill in missing languages."""
    found = language_id.predict(docs, language_id.fit(docs)).where("NOT rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop runs of lines that an earlier document has, and documents of which nothing is left."""
    found = line_dedup.remove_repeated_lines(docs, by_words=False)
    return with_true_length(found.where("n_removed = 0 OR trim(text) != ''").select(docs.columns))


def by_text(docs: DataFrame) -> DataFrame:
    """Ids and texts, the id with the text's hash: ids may be null or stand for several texts."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")


def is_same(other: str) -> Column:
    """Whether a document is the one that ``other``, an id of ``by_text``, stands for."""
    return F.col("doc_id").eqNullSafe(F.col(f"{other}.doc_id")) & (
        F.xxhash64("text") == F.col(f"{other}.text_hash"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id (null before all) of each group of near
    duplicates; of several texts under that id, the one with the smallest hash."""
    kept = jaccard_join.near_duplicates(by_text(docs)).where("doc_id = component_id").select(
        F.xxhash64("doc_id.doc_id", "doc_id.text_hash").alias("__key")).distinct()
    # Both steps deal rows out by the key, so that texts move once.
    rows = docs.withColumn("__key", F.xxhash64("doc_id", F.xxhash64("text")))
    return rows.join(kept, "__key", "left_semi").dropDuplicates(["__key", "doc_id", "text"]).drop("__key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.with_contamination(
        decontaminate.find_benchmark_text(by_text(docs), benchmark))
    dropped = saved(found.where("contaminated").select(F.col("doc_id").alias("dropped")))
    return docs.join(dropped, is_same("dropped"), "left_anti")


def drop_contaminated_and_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop contaminated documents, then long passages that an earlier document has.

    No document is dropped whole after that, so each passage's first place stays. Sooner,
    near copies would be cut to the few words that are their own, and those would stay.
    """
    clean = drop_contaminated(spark, docs, data_dir)
    found = line_dedup.remove_repeated_lines(clean, by_lines=False)
    return with_true_length(found.where("n_removed = 0 OR trim(text) != ''").select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's token ids in training sequences."""
    return packing.pack_documents(docs, vocabulary())


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated_and_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table in ``data_dir``; returns the last one's result."""
    rows = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        with freed_shuffles(spark):
            stage(spark, rows, data_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
