"""Command-line jobs, for ``spark-submit`` or ``python -m opinari``.

    python -m opinari train        --corpus PATH --model DIR [--text-col C --label-col C]
    python -m opinari train-uploads --uploads DIR --model DIR
    python -m opinari score        --model DIR --input PATH --output DIR [--text-col C]
    python -m opinari stream-inbox --inbox DIR --model DIR --corpus PATH --log DIR
                                   --checkpoint DIR [--files-per-batch N] [--once]
    python -m opinari score-requests --model DIR --requests PATH --log DIR --output DIR
    python -m opinari stream-requests --landing DIR --model DIR --results DIR --log DIR
                                   --checkpoint DIR [--files-per-batch N] [--once]
    python -m opinari stats        --log DIR [--json]
    python -m opinari export-json  --log DIR --output DIR

Paths may be on any file system Spark can reach. The session is taken from the
environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from opinari.operators import model as M
from opinari.operators import reports as R
from opinari.operators import requests as Q
from opinari.plans import uploads as U
from opinari.sources.log import read_log
from opinari.streaming import requests as RS
from opinari.streaming.inbox import run_to_end


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="opinari", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    t = sub.add_parser("train", help="fit on a labelled Parquet table and save the model")
    t.add_argument("--corpus", required=True)
    t.add_argument("--model", required=True)
    t.add_argument("--text-col", default="text")
    t.add_argument("--label-col", default="label")

    u = sub.add_parser("train-uploads", help="fit on a folder of labelled CSV uploads")
    u.add_argument("--uploads", required=True)
    u.add_argument("--model", required=True)

    s = sub.add_parser("score", help="score a Parquet table of texts")
    s.add_argument("--model", required=True)
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--text-col", default="text")

    i = sub.add_parser("stream-inbox", help="score CSV files as they land; append to the log")
    i.add_argument("--inbox", required=True)
    i.add_argument("--model", required=True)
    i.add_argument("--corpus", required=True, help="labelled table, used if no model exists")
    i.add_argument("--log", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--files-per-batch", type=int, default=1)
    i.add_argument("--spread-partitions", type=int, default=None)
    i.add_argument("--once", action="store_true", help="process what is there, then stop")

    q = sub.add_parser("score-requests",
                       help="validate and score request bodies; log the accepted ones")
    q.add_argument("--model", required=True)
    q.add_argument("--requests", required=True, help="Parquet table: request_id, body")
    q.add_argument("--log", required=True)
    q.add_argument("--output", required=True, help="where the per-request results go")

    r = sub.add_parser("stream-requests",
                       help="validate and score request files as they land; log accepted ones")
    r.add_argument("--landing", required=True, help="folder of Parquet request files")
    r.add_argument("--model", required=True)
    r.add_argument("--results", required=True)
    r.add_argument("--log", required=True)
    r.add_argument("--checkpoint", required=True)
    r.add_argument("--files-per-batch", type=int, default=None)
    r.add_argument("--once", action="store_true", help="process what is there, then stop")

    st = sub.add_parser("stats", help="print the log summary")
    st.add_argument("--log", required=True)
    st.add_argument("--json", action="store_true")

    e = sub.add_parser("export-json", help="write the log as JSON-lines documents")
    e.add_argument("--log", required=True)
    e.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"opinari-{args.command}").getOrCreate()
    if args.command == "train":
        corpus = spark.read.parquet(args.corpus)
        model = M.fit(corpus, text_col=args.text_col, label_col=args.label_col)
        M.save(model, args.model)
        M.class_table(spark, model).show(truncate=False)
    elif args.command == "train-uploads":
        _, classes = U.train_from_uploads(spark, args.uploads, args.model)
        classes.show(truncate=False)
    elif args.command == "score":
        scored = M.score(M.load(args.model), spark.read.parquet(args.input), args.text_col)
        scored.write.mode("errorifexists").parquet(args.output)
    elif args.command == "stream-inbox":
        query = U.run_inbox_job(spark, args.inbox, args.model,
                                lambda: spark.read.parquet(args.corpus), args.log,
                                args.checkpoint, max_files_per_trigger=args.files_per_batch,
                                available_now=args.once,
                                spread_partitions=args.spread_partitions)
        if args.once:
            run_to_end(query)
        else:
            query.awaitTermination()
    elif args.command == "score-requests":
        results = Q.score_requests(M.load(args.model), spark.read.parquet(args.requests))
        results.write.mode("errorifexists").parquet(args.output)
        Q.log_accepted(spark.read.parquet(args.output), args.log)
    elif args.command == "stream-requests":
        query = RS.start_request_stream(
            RS.read_request_stream(spark, args.landing, args.files_per_batch),
            M.load(args.model), args.results, args.log, args.checkpoint,
            available_now=args.once)
        if args.once:
            run_to_end(query)
        else:
            query.awaitTermination()
    elif args.command == "stats":
        log = read_log(spark, args.log)
        if args.json:
            print(R.stats_document(log).first().json)
        else:
            R.stats_summary(log).show(truncate=False)
    elif args.command == "export-json":
        R.write_json_lines(read_log(spark, args.log), args.output)


if __name__ == "__main__":
    main()
