import datetime as dt
import os
from collections import Counter

import pytest

from opinari.operators import model as M
from opinari.sources.log import LOG_SCHEMA, append_records, compact_log, read_log, write_batch

# Made-up inbox files: quoting, a missing label, an unseen label, an empty text,
# a header-only file and a repeated body under another name.
FILES = {
    "001.csv": 'texto,sentimiento\nmuy bueno,positivo\n"malo, muy malo",\n"",mixto\n',
    "002.csv": 'text,label\r\n"línea\r\ndos",neutral\r\nbueno\r\n',
    "003.csv": "texto,sentimiento\n",
    "004.csv": 'texto,sentimiento\nmuy bueno,positivo\n"malo, muy malo",\n"",mixto\n',
}


def write(folder, name, body, mtime=None):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(body.encode("utf-8"))
    if mtime is not None:
        os.utime(path, (mtime, mtime))


@pytest.fixture(scope="module")
def model(spark):
    return M.fit(spark.createDataFrame(
        [("muy bueno", "positivo"), ("malo", "negativo"), ("pedido", "neutral")],
        "text string, label string"))


def rows_of(df, cols=("text", "sentiment", "confidence")):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def _record(i, text="x"):
    return (i, text, "p", 0.5, dt.datetime(2025, 3, 1, 8, 0, 0), None, None)


def _ids(log):
    return sorted((r.prediction_id, r.batch_id) for r in log.collect())


def test_replayed_batch_keeps_only_its_last_attempt(spark, tmp_path):
    log = str(tmp_path / "log")
    first = spark.createDataFrame([_record("a")], LOG_SCHEMA)
    second = spark.createDataFrame([_record("b"), _record("c", "y")], LOG_SCHEMA)
    assert write_batch(first, log, "s1", 0)
    assert write_batch(first, log, "s1", 1)
    begun = read_log(spark, log)
    assert write_batch(second, log, "s1", 1)        # a replay of batch 1
    assert not write_batch(second.limit(0), log, "s1", 2)
    # A write that stopped midway has not left its hidden folder.
    second.write.parquet(os.path.join(log, "s1", "batch-000000000003", "_writing-attempt-1"))
    assert _ids(read_log(spark, log)) == [("a", 0), ("b", 1), ("c", 1)]
    # A read that began before the replay has the batch once, as it was.
    assert _ids(begun) == [("a", 0), ("a", 1)]


def test_compaction_keeps_every_record_and_later_replays_still_replace(spark, tmp_path):
    log = str(tmp_path / "log")
    assert not compact_log(spark, log)              # nothing was ever written
    for batch in range(5):
        write_batch(spark.createDataFrame([_record(f"s{batch}"), _record(f"t{batch}", None)],
                                          LOG_SCHEMA), log, "s1", batch)
    append_records(spark.createDataFrame([_record("api"), _record("api")], LOG_SCHEMA), log)
    before, begun = read_log(spark, log), read_log(spark, log)
    rows = sorted(map(str, before.collect()))
    assert compact_log(spark, log)
    assert sorted(map(str, read_log(spark, log).collect())) == rows
    assert sorted(map(str, begun.collect())) == rows
    assert len(before.inputFiles()) > 5 and len(read_log(spark, log).inputFiles()) == 1

    write_batch(spark.createDataFrame([_record("new")], LOG_SCHEMA), log, "s1", 4)
    write_batch(spark.createDataFrame([_record("next")], LOG_SCHEMA), log, "s1", 5)
    append_records(spark.createDataFrame([_record("late")], LOG_SCHEMA), log)
    expected = sorted([*((f"{x}{b}", b) for x in "st" for b in range(4)), ("new", 4), ("next", 5)])

    def stream_and_other():
        got = read_log(spark, log).collect()
        return (sorted((r.prediction_id, r.batch_id) for r in got if r.batch_id is not None),
                sorted(r.prediction_id for r in got if r.batch_id is None))

    assert stream_and_other() == (expected, ["api", "api", "late"])
    assert compact_log(spark, log)
    assert stream_and_other() == (expected, ["api", "api", "late"])
    write_batch(spark.createDataFrame([_record("newer")], LOG_SCHEMA), log, "s1", 4)
    assert ("newer", 4) in stream_and_other()[0] and ("new", 4) not in stream_and_other()[0]
