import os

from pyspark.sql import functions as F

from opinari.llm import language_id
from tests.llm.rows import empty_documents, odd_documents, prose


def test_held_out_accuracy_and_odd_rows(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01/documents.parquet"))
    model = language_id.fit(docs.where("doc_id % 2 = 0"), per_language=60)
    rows = language_id.predict(docs.where("doc_id % 2 = 1"), model).collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)
    assert sum(r.rejected for r in rows) < 0.01 * len(rows)
    odd = language_id.predict(odd_documents(spark, ["12 34 !!", "ж ф 日本語の文章です"]), model)
    assert odd.columns == ["doc_id", "text", "lang", "shard", "lang_pred", "score", "rejected"]
    by_id = {r.doc_id: r for r in odd.collect()}
    for i in (1, 2, 5, 100):
        assert (by_id[i].lang_pred, by_id[i].score, by_id[i].rejected) == ("und", 0.0, True)
    assert by_id[101].rejected and by_id[101].lang_pred in model.languages
    assert odd.where(~F.col("score").between(0, 1)).count() == 0
    assert language_id.predict(empty_documents(spark), model).count() == 0


def test_copies_of_one_text_neither_hide_a_language_nor_crowd_the_sample(spark):
    one = "una sola frase que se repite muchas veces"
    rows = [(one, "es")] * 5000 + [(prose(i, 40), "en") for i in range(30)]
    table = spark.createDataFrame(rows, "text string, lang string")
    for part in (table, table.where("lang = 'es'")):
        found = language_id.predict(part, language_id.fit(part)).where("lang != lang_pred OR rejected")
        assert found.count() == 0
