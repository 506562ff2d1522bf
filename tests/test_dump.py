"""Import of a made-up document store's dump."""

import datetime as dt
import json

from opinari.sources.dump import import_dump
from opinari.sources.log import append_records, prediction_records, read_log

TIME = "2025-03-01T08:05:00.123Z"


def document(name, text, **more):
    return json.dumps({"_id": {"$oid": name}, "texto_original": text, "sentimiento_predicho": "positivo",
                       "confianza": 0.89, "timestamp": {"$date": TIME}} | more)


def test_only_new_documents_are_added_and_broken_lines_reported(spark, tmp_path):
    log, dump = str(tmp_path / "log"), tmp_path / "dump"
    old = spark.createDataFrame([("a1", "vieja", "neutral", 0.5)],
                                "prediction_id string, text string, sentiment string, confidence double")
    append_records(prediction_records(old, prediction_id=old.prediction_id), log)
    before = read_log(spark, log).collect()
    text = 'línea "uno"\n\tdos \\ 😀 \r'
    broken = ['{"_id": {"$oid": "ab12"}, "texto_ori', "[1]", '{"texto_original": "no id"}',
              document("a5", "x", timestamp={"$date": "yesterday"})]
    dump.mkdir()
    (dump / "part.json").write_text("\n".join(
        [document("a1", "other"), document("a2", text), document("a3", None, confianza=None), "",
         document("a4", "x"), document("a4", "x"), *broken]), encoding="utf-8")
    for _ in range(2):
        rejected = import_dump(spark, str(dump), log)
        assert sorted(r.line for r in rejected.collect()) == sorted(broken)
        rows = {r.prediction_id: r for r in read_log(spark, log).collect()}
        assert read_log(spark, log).count() == len(rows) == 4 and rows["a1"] == before[0]
        assert (rows["a2"].text, rows["a2"].writer, rows["a2"].batch_id) == (text, "import", None)
        assert rows["a2"].scored_at == dt.datetime(2025, 3, 1, 8, 5, 0, 123000)
        assert (rows["a3"].text, rows["a3"].confidence) == (None, 0.0)
