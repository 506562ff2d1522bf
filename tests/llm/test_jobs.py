import hashlib

from opinari.llm import jobs


def test_secret_counts_and_digest(spark, tmp_path):
    # A made-up credential.
    rows = [(1, "é password=abcdefghijkl 0123456789abcdef"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.document_secrets(spark, str(tmp_path)).collect()}
    spans = "assign:2:23,hex:24:40"
    assert found[1].spans == spans
    assert found[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (1, 0, 1)
    assert (found[2].n_assign, found[2].spans) == (0, "")
