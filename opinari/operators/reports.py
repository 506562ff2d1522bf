"""Dashboard queries over the prediction log, each a function from DataFrame to DataFrame.

All of them read the log once. Grouping is by the predicted label exactly as
stored (case and spaces matter), and aggregates are partial on the map side, so a
label holding a third of the log costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinari.operators.ranking import with_position

MICROS_PER_SECOND = 1_000_000
GRAIN_MICROS = {"hour": 3600 * MICROS_PER_SECOND, "day": 86400 * MICROS_PER_SECOND}

RECORD_FIELDS = ["prediction_id", "text", "sentiment", "confidence", "scored_at"]


def newest_first() -> list[Column]:
    """Listing order: newest write first, ties broken by descending id."""
    return [F.col("scored_at").desc(), F.col("prediction_id").desc()]


def filter_sentiment(log: DataFrame, sentiment: str | None) -> DataFrame:
    """Rows whose label equals ``sentiment`` exactly; None or "" keeps every row."""
    if not sentiment:
        return log
    return log.where(F.col("sentiment") == F.lit(sentiment))


def count_predictions(log: DataFrame) -> DataFrame:
    return log.agg(F.count(F.lit(1)).alias("total"))


def sentiment_distribution(log: DataFrame) -> DataFrame:
    return log.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))


def confidence_histogram(log: DataFrame) -> DataFrame:
    """Records per sentiment and tenth of confidence: band b holds b/10 up to (b + 1)/10.

    Band 9 also holds 1.0. A confidence that is null, not a number or outside 0 to 1 is
    in band -1.
    """
    c = F.col("confidence")
    # Compared with the decimals themselves: 0.3 * 10 would round to a neighbouring band.
    band = sum((c >= F.lit(b / 10)).cast("int") for b in range(1, 10))
    return (log.withColumn("band", F.when(c.between(0.0, 1.0) & ~F.isnan(c), band).otherwise(-1))
            .groupBy("sentiment", "band").agg(F.count(F.lit(1)).alias("n")))


def avg_confidence(log: DataFrame) -> DataFrame:
    """Mean confidence over the whole log; 0.0 (never null) when it is empty."""
    return log.agg(F.coalesce(F.avg("confidence"), F.lit(0.0)).alias("avg_confidence"))


def confidence_by_sentiment(log: DataFrame) -> DataFrame:
    return log.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"),
                                        F.avg("confidence").alias("avg_confidence"))


def stats_summary(log: DataFrame) -> DataFrame:
    """Total, label -> count map and mean confidence, from one scan of the log.

    The per-label partial sums are tiny (one row per label), so the final
    one-row aggregate over them is cheap. An empty log gives ``(0, {}, 0.0)``.
    """
    per_label = log.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum("confidence").alias("conf_sum"))
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return per_label.agg(
        total.alias("total"),
        F.map_from_entries(F.collect_list(F.struct("sentiment", "n"))).alias("distribution"),
        F.coalesce(F.try_divide(F.sum("conf_sum"), F.sum("n")), F.lit(0.0))
        .alias("avg_confidence"))


def stats_document(log: DataFrame) -> DataFrame:
    """The statistics response as one JSON object per the endpoint's field names."""
    s = stats_summary(log)
    return s.select(F.to_json(F.struct(
        F.col("total").alias("total_documentos"),
        F.col("distribution").alias("distribucion_sentimientos"),
        F.col("avg_confidence").alias("confianza_promedio"))).alias("json"))


def list_predictions(log: DataFrame, sentiment: str | None) -> DataFrame:
    """Every match, newest first, numbered from 1, with the match count on each row."""
    matches = filter_sentiment(log, sentiment).select(*RECORD_FIELDS)
    numbered, total = with_position(matches, ["scored_at", "prediction_id"])
    return numbered.select("position", F.lit(total).cast("bigint").alias("total"),
                           *RECORD_FIELDS)


def latest_predictions(log: DataFrame, n: int = 50, sentiment: str | None = None) -> DataFrame:
    """The newest ``n`` matches in position order (a top-k, not a full sort)."""
    top = filter_sentiment(log, sentiment).orderBy(*newest_first()).limit(max(int(n), 0))
    w = Window.orderBy(*newest_first())
    return (top.select(F.row_number().over(w).cast("bigint").alias("position"),
                       *RECORD_FIELDS)
            .orderBy("position"))


def latest_by_sentiment(log: DataFrame, n: int = 5, parts: int = 64) -> DataFrame:
    """Each label's newest ``n`` rows. Every label is ranked in ``parts`` parts first, so
    one that holds a third of the log is spread over tasks however large ``n`` is."""
    part = F.pmod(F.xxhash64("prediction_id"), F.lit(parts))
    newest = (log.withColumn("rank", F.row_number().over(
        Window.partitionBy("sentiment", part).orderBy(*newest_first()))).where(F.col("rank") <= int(n)))
    position = F.row_number().over(Window.partitionBy("sentiment").orderBy(*newest_first()))
    return (newest.select("sentiment", position.cast("bigint").alias("position"),
                          "prediction_id", "text", "confidence", "scored_at")
            .where(F.col("position") <= int(n)))


def listing_document(log: DataFrame, sentiment: str | None) -> DataFrame:
    """One row: the match count and all matches as an array, newest first.

    The response is one row by definition, so its array holds every match; the
    ordering is done inside the array (by the sort key packed in front), not by a
    global sort.
    """
    matches = filter_sentiment(log, sentiment)
    keyed = F.struct(F.col("scored_at").alias("k1"), F.col("prediction_id").alias("k2"),
                     F.struct(*RECORD_FIELDS).alias("r"))
    return matches.agg(
        F.count(F.lit(1)).alias("total"),
        F.transform(F.sort_array(F.collect_list(keyed), asc=False), lambda x: x["r"])
        .alias("records"))


def writer_activity(log: DataFrame) -> DataFrame:
    """Per log writer (a stream job or on-demand scoring): how many predictions, how
    many micro-batches, the mean confidence and the first and last write time."""
    return log.groupBy("writer").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("batch_id").alias("batches"),
        F.avg("confidence").alias("avg_confidence"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"))


def batch_throughput(log: DataFrame) -> DataFrame:
    """Per stream micro-batch: rows, first and last write, the seconds since the writer's
    previous batch was written, and rows per second over that time (both null for a first
    batch). On-demand rows, which have no batch, are left out. Replayed writes should be
    gone (:func:`drop_replayed_writes`), or they count as late rows of their batch."""
    per_batch = (log.where(F.col("batch_id").isNotNull()).groupBy("writer", "batch_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("scored_at").alias("first_scored_at"),
                      F.max("scored_at").alias("last_scored_at")))
    last = F.unix_micros("last_scored_at")
    before = F.lag(last).over(Window.partitionBy("writer").orderBy("batch_id"))
    seconds = F.col("seconds_since_previous")
    return (per_batch.withColumn("seconds_since_previous", (last - before) / MICROS_PER_SECOND)
            .withColumn("rows_per_second", F.when(seconds > 0, F.col("n") / seconds)))


def top_terms(log: DataFrame, k: int = 20) -> DataFrame:
    """Per sentiment the ``k`` terms that most of its predictions hold, ties by term.

    ``log`` has ``sentiment`` and ``terms``; a prediction counts once per distinct term.
    ``n`` counts the sentiment's predictions with the term, ``n_all`` those of all.
    """
    counts = (log.select("sentiment", F.explode(F.array_distinct("terms")).alias("term"))
              .groupBy("sentiment", "term").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("sentiment").orderBy(F.desc("n"), "term")
    return (counts.withColumn("n_all", F.sum("n").over(Window.partitionBy("term")))
            .withColumn("position", F.row_number().over(order).cast("bigint"))
            .where(F.col("position") <= k)
            .select("sentiment", "position", "term", "n", "n_all"))


def label_scores(scored: DataFrame) -> DataFrame:
    """Precision, recall and F1 of every true ``label`` against the predicted ``sentiment``.

    A label that was never predicted has no precision; predictions of labels that no row
    has are wrong but get no row of their own.
    """
    pairs = scored.groupBy("label", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    hit = F.when(F.col("label") == F.col("sentiment"), F.col("n")).otherwise(0)
    predicted = pairs.groupBy(F.col("sentiment").alias("label")).agg(F.sum("n").alias("predicted"))
    return (pairs.groupBy("label").agg(F.sum("n").alias("n_rows"), F.sum(hit).alias("n_correct"))
            .join(predicted, "label", "left")
            .withColumn("n_predicted", F.coalesce("predicted", F.lit(0)).cast("bigint"))
            .select("label", "n_rows", "n_predicted", "n_correct",
                    F.try_divide("n_correct", "n_predicted").alias("precision"),
                    (F.col("n_correct") / F.col("n_rows")).alias("recall"),
                    (2 * F.col("n_correct") / (F.col("n_rows") + F.col("n_predicted"))).alias("f1")))


def daily_accuracy(scored: DataFrame, time_col: str) -> DataFrame:
    """Per UTC day of ``time_col``: records, those with a true label, how many of these were
    predicted right, and their mean confidence (null without labelled records)."""
    labelled = F.col("label").isNotNull()
    return (scored.groupBy(utc_bucket(F.col(time_col), "day").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.count("label").alias("n_labelled"),
                 F.count_if(F.col("label") == F.col("sentiment")).alias("n_correct"),
                 F.avg(F.when(labelled, F.col("confidence"))).alias("avg_confidence"))
            .select("day", "n_records", "n_labelled", "n_correct",
                    F.try_divide("n_correct", "n_labelled").alias("accuracy"), "avg_confidence"))


def utc_bucket(ts: Column, grain: str) -> Column:
    """Start of the UTC hour or day of ``ts``, independent of the session time zone."""
    size = GRAIN_MICROS[grain]
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def prediction_timeline(log: DataFrame, grain: str = "day") -> DataFrame:
    if grain not in GRAIN_MICROS:
        raise ValueError(f"grain must be one of {sorted(GRAIN_MICROS)}")
    return (log.groupBy(utc_bucket(F.col("scored_at"), grain).alias("bucket"), "sentiment")
            .agg(F.count(F.lit(1)).alias("n")))


def iso_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` in UTC whatever the session time zone."""
    day = F.lit(86400 * MICROS_PER_SECOND)
    micros = F.unix_micros(ts)
    rem = F.pmod(micros, day)
    date = F.date_from_unix_date(((micros - rem) / day).cast("int")).cast("string")
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d", date,
        (rem / F.lit(3600 * MICROS_PER_SECOND)).cast("int"),
        (F.pmod(rem, F.lit(3600 * MICROS_PER_SECOND)) / F.lit(60 * MICROS_PER_SECOND)).cast("int"),
        (F.pmod(rem, F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("int"),
        F.pmod(rem, F.lit(MICROS_PER_SECOND)))


def export_documents(log: DataFrame) -> DataFrame:
    """Each record as the endpoint's JSON document: ``(prediction_id, json)``."""
    doc = F.to_json(F.struct(
        F.col("prediction_id").alias("_id"),
        F.col("text").alias("texto_original"),
        F.col("sentiment").alias("sentimiento_predicho"),
        F.col("confidence").alias("confianza"),
        iso_utc(F.col("scored_at")).alias("timestamp")), {"ignoreNullFields": "false"})
    return log.select("prediction_id", doc.alias("json"))


def write_json_lines(log: DataFrame, path: str) -> None:
    """Write the documents of :func:`export_documents` as JSON-lines text files."""
    export_documents(log).select("json").write.mode("errorifexists").text(path)


def drop_replayed_writes(log: DataFrame, gap_seconds: float = 1.0,
                         least_share: float = 0.7) -> DataFrame:
    """Undo a non-idempotent sink: drop the copies that a replayed micro-batch left.

    A pause of more than ``gap_seconds`` between two rows of a ``(writer, batch_id)`` splits it
    into writes. A replay repeats the batch's records in their order. So a write counts as one
    if at least ``least_share`` of its rows have the text, sentiment and confidence that the row
    at the same place has in an earlier write, as far as that goes. Of its records it then keeps
    only those that no earlier write has as often, for example because that was cut short. All
    else stays: a batch that was written once, with a pause, and rows without a batch id or a
    writer.

    Pauses are found on the earliest and latest write time per slot of ``gap_seconds``, and only
    batches with a pause are looked at row by row, each write on its own.
    """
    batch = ["writer", "batch_id"]
    gap = max(int(gap_seconds * MICROS_PER_SECOND), 1)
    t = F.unix_micros(F.col("scored_at"))
    slots = (log.where(F.col("batch_id").isNotNull())
             .groupBy(*batch, F.floor(t / F.lit(gap)).alias("slot"))
             .agg(F.min(t).alias("first_us"), F.max(t).alias("last_us")))
    previous = F.lag("last_us").over(Window.partitionBy(*batch).orderBy("slot"))
    starts = (slots.withColumn("previous_us", previous)
              .where(F.col("first_us") - F.col("previous_us") > F.lit(gap))
              .groupBy(*batch).agg(F.collect_list("first_us").alias("starts")))

    in_write = Window.partitionBy(*batch, "write").orderBy("scored_at", "prediction_id")
    at_place = Window.partitionBy(*batch, "place").orderBy("write")
    copies = Window.partitionBy(*batch, "write", "record").orderBy("scored_at", "prediction_id")
    paused = (log.join(starts, batch).withColumn("write", F.size(F.filter("starts", lambda s: s <= t)))
              .withColumn("record", F.xxhash64(F.col("text").isNull(), "text", "sentiment", "confidence"))
              .withColumns({"place": F.row_number().over(in_write), "copy": F.row_number().over(copies)})
              .withColumns({"before": F.when(F.row_number().over(at_place) > 1, F.first("record").over(at_place)),
                            "again": F.row_number().over(Window.partitionBy(*batch, "record", "copy")
                                                         .orderBy("write")) > 1}))
    same = F.avg((F.col("before") == F.col("record")).cast("int"))
    replays = (paused.groupBy(*batch, "write").agg(same.alias("share")).where(F.col("share") >= least_share)
               .select(*batch, "write", F.lit(True).alias("again")))
    kept = paused.join(replays, [*batch, "write", "again"], "left_anti")
    return log.join(starts, batch, "left_anti").select(*log.columns).unionByName(kept.select(*log.columns))
