"""Ready-made jobs over a folder of tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinari.llm import (bm25_search, decontaminate, jaccard_join, language_id, line_dedup, packing,
                         paragraph_dedup, secret_scan, sharding, token_files)
from opinari.session import freed_shuffles, new_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def vocabulary() -> str:
    """The tokenizers file that the jobs use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_true_length(docs: DataFrame) -> DataFrame:
    """The column ``n_chars``, if there is one, brought up to date with changed texts."""
    kinds = dict(docs.dtypes)
    return docs.withColumn("n_chars", F.length("text").cast(kinds["n_chars"])) if "n_chars" in kinds else docs


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents whose three-word shingles are at least 90 per cent alike."""
    return jaccard_join.near_duplicates(documents(spark, data_dir), n=3, percent=90)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat a passage of an earlier one."""
    return with_true_length(line_dedup.remove_repeated_lines(documents(spark, data_dir)))


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the paragraphs that an earlier one has, exactly or nearly, and
    without any other passage of 50 or more words that an earlier one has.

    Passages come second. Sooner, they would leave pieces of paragraphs that are like no other.
    """
    path = new_folder(spark, "paragraphs")
    with freed_shuffles(spark):
        paragraph_dedup.remove_repeated_paragraphs(documents(spark, data_dir)).withColumnRenamed(
            "n_removed", "n_lines").write.parquet(path)
    found = line_dedup.remove_repeated_lines(spark.read.parquet(path), by_lines=False, within=False)
    names = [c for c in found.columns if c not in ("n_lines", "kept_in", "n_removed")]
    return with_true_length(found.select(
        *names, (F.col("n_lines") + F.col("n_removed")).alias("n_removed"), "kept_in"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th document, the ten documents that match its text best."""
    docs = documents(spark, data_dir)
    queries = docs.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return bm25_search.search(docs, queries, k=10)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether it is contaminated."""
    found = decontaminate.with_contamination(decontaminate.find_benchmark_text(
        documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "longest")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 random shards of equal row counts: where each one went."""
    rows = sharding.shuffle_into_shards(spark, f"{data_dir}/documents.parquet", 16)
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 token ids."""
    return packing.pack_documents(documents(spark, data_dir), vocabulary(), 4096)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, places and a digest of the places."""
    base = ("assign", "access", "hex")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    found = secret_scan.find_secrets(documents(spark, data_dir))
    return found.select(
        "doc_id", *(of_kind(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256)
        .alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read the files, and list the documents."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(documents(spark, data_dir), path, vocabulary())
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, by a model learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
