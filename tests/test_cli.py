import json
import os

from opinari.__main__ import main
from opinari.sources.log import read_log


def test_command_line_jobs(spark, tmp_path, capsys):
    corpus = str(tmp_path / "corpus")
    # A made-up labelled corpus.
    spark.createDataFrame([("muy bueno", "positivo"), ("malo", "negativo"),
                           ("el pedido", "neutral")], "text string, label string") \
        .write.parquet(corpus)
    model = str(tmp_path / "model")
    main(["train", "--corpus", corpus, "--model", model])
    assert os.path.isdir(os.path.join(model, "metadata"))

    texts, scored = str(tmp_path / "texts"), str(tmp_path / "scored")
    spark.createDataFrame([(1, "bueno"), (2, None)], "id int, text string").write.parquet(texts)
    main(["score", "--model", model, "--input", texts, "--output", scored])
    assert spark.read.parquet(scored).count() == 2

    inbox, log = str(tmp_path / "inbox"), str(tmp_path / "log")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("texto,sentimiento\nmuy bueno,\nmalo malo,negativo\n")
    main(["stream-inbox", "--inbox", inbox, "--model", model, "--corpus", corpus,
          "--log", log, "--checkpoint", str(tmp_path / "ckpt"), "--once"])
    assert read_log(spark, log).count() == 2

    requests = str(tmp_path / "requests")
    # Made-up request bodies: one valid, one not.
    spark.createDataFrame([(1, '{"texto":"muy bueno"}'), (2, "nope")],
                          "request_id long, body string").write.parquet(requests)
    main(["score-requests", "--model", model, "--requests", requests, "--log", log,
          "--output", str(tmp_path / "results")])
    results = {r.request_id: r for r in spark.read.parquet(str(tmp_path / "results")).collect()}
    assert results[1].sentiment is not None and results[2].error is not None

    landing = str(tmp_path / "landing")
    # Made-up request rows landing as a file.
    spark.createDataFrame([(3, None, "app", '{"texto":"malo"}')],
                          "request_id long, received_at timestamp, client string, body string") \
        .write.parquet(landing)
    main(["stream-requests", "--landing", landing, "--model", model, "--results",
          str(tmp_path / "stream-results"), "--log", log, "--checkpoint",
          str(tmp_path / "ckpt-requests"), "--once"])

    capsys.readouterr()
    main(["stats", "--log", log, "--json"])
    doc = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert doc["total_documentos"] == 4

    main(["export-json", "--log", log, "--output", str(tmp_path / "json")])
    assert spark.read.text(str(tmp_path / "json")).count() == 4
