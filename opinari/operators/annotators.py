"""Which annotators can be trusted, and what label a text should have (Dawid and Skene).

Every annotator has an unknown error rate for each true label, and every text an unknown true
label. Each is estimated from the other in turns, by expectation maximisation over all texts
that several people labelled.

Texts with the same votes have the same chances throughout, so each set of votes is worked
on once, with the number of its texts as weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinari.functions.text import clean_text
from opinari.session import shared_folder


def _votes(corpus: DataFrame) -> DataFrame:
    """Each text's votes as one sorted array of (annotator, label, n); ``clean`` is its key and
    ``text`` how it was first written. Repeated rows count once."""
    rows = corpus.distinct().withColumn("clean", clean_text("text")).where(
        "label IS NOT NULL AND clean != ''")
    return (rows.groupBy("clean", "annotator", "label").agg(F.count("*").alias("n"), F.min("text").alias("text"))
            .groupBy("clean").agg(F.min("text").alias("text"),
                                  F.sort_array(F.collect_list(F.struct("annotator", "label", "n"))).alias("votes")))


def annotator_reliability(corpus: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """``(annotators, texts)`` of a table with text, label and annotator.

    Rows without a label, or whose text has no word after cleaning, are no votes. Texts that
    clean alike are one text. ``annotators``: votes (``n_votes``), those on texts that others
    labelled too (``n_compared``), and ``accuracy``, how likely those are right on average (null
    if there are none). ``texts``: ``text``, its most probable ``label`` and that label's
    ``probability``; a text with one annotator keeps the label that it has most often. Of equally
    probable labels the first by name is taken.
    """
    shared_folder(corpus.sparkSession)
    voted = _votes(corpus).withColumn("pattern", F.xxhash64("votes")).checkpoint()
    patterns = voted.groupBy("pattern").agg(F.first("votes").alias("votes"), F.count("*").alias("texts"))
    compared = F.size(F.array_distinct(F.transform("votes", lambda v: v["annotator"]))) > 1
    patterns = patterns.withColumn("compared", compared).checkpoint()
    votes = patterns.select("pattern", "texts", "compared", F.explode("votes").alias("v")).select(
        "pattern", "texts", "compared", "v.*").checkpoint()

    # The chance of each true label, at first its share of the votes.
    cast = F.sum("n").over(Window.partitionBy("pattern"))
    shares = votes.groupBy("pattern", F.col("label").alias("truth")).agg(F.sum("n").alias("n")).select(
        "pattern", "truth", (F.col("n") / cast).alias("p")).checkpoint()
    both = votes.where("compared").drop("compared")
    chances = shares.join(patterns.where("compared").select("pattern", "texts"), "pattern").checkpoint()
    n_votes = both.groupBy("pattern").agg(F.count("*").alias("kinds"))

    for _ in range(rounds):
        frequency = chances.groupBy("truth").agg(F.sum(F.col("p") * F.col("texts")).alias("q"))
        errors = (both.join(chances.drop("texts"), "pattern").groupBy("annotator", "truth", "label")
                  .agg(F.sum(F.col("texts") * F.col("n") * F.col("p")).alias("e")).where("e > 0"))
        every = F.sum("e").over(Window.partitionBy("annotator", "truth"))
        errors = errors.select("annotator", "truth", "label", F.ln(F.col("e") / every).alias("log_e"))
        # A label is possible only if no vote speaks against it for certain.
        likely = (both.join(errors, ["annotator", "label"]).groupBy("pattern", "truth")
                  .agg(F.sum(F.col("n") * F.col("log_e")).alias("log_p"), F.count("*").alias("kinds"),
                       F.first("texts").alias("texts"))
                  .join(n_votes, ["pattern", "kinds"]).join(frequency, "truth")
                  .withColumn("log_p", F.col("log_p") + F.ln("q")))
        own = Window.partitionBy("pattern")
        likely = likely.withColumn("p", F.exp(F.col("log_p") - F.max("log_p").over(own)))
        chances = likely.select("pattern", "truth", "texts", (F.col("p") / F.sum("p").over(own)).alias("p")
                                ).where("p > 0").checkpoint()

    right = both.join(chances.drop("texts"), (both.pattern == chances.pattern) & (both.label == chances.truth),
                      "left").groupBy("annotator").agg(
        (F.sum(F.col("texts") * F.col("n") * F.coalesce("p", F.lit(0.0)))
         / F.sum(F.col("texts") * F.col("n"))).alias("accuracy"))
    weight = F.col("texts") * F.col("n")
    annotators = (votes.groupBy("annotator").agg(
        F.sum(weight).alias("n_votes"), F.sum(F.when(F.col("compared"), weight).otherwise(0)).alias("n_compared"))
        .join(right.withColumnRenamed("annotator", "name"), F.col("annotator").eqNullSafe(F.col("name")), "left")
        .select("annotator", "n_votes", "n_compared", "accuracy"))

    alone = shares.join(patterns.where("NOT compared").select("pattern"), "pattern")
    best = (alone.unionByName(chances.drop("texts")).groupBy("pattern")
            .agg(F.min(F.struct((-F.col("p")).alias("p"), "truth")).alias("best")))
    texts = voted.join(best, "pattern").select("text", F.col("best.truth").alias("label"),
                                               (-F.col("best.p")).alias("probability"))
    return annotators, texts
