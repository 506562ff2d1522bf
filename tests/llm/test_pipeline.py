import pytest

import corpus_pipeline
from tests.llm.rows import odd_documents, prose


@pytest.fixture
def data_dir(spark, tmp_path):
    item = prose(700, 60)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    near = prose(701, 300)
    passage = "\n".join(prose(710 + i, 12) for i in range(4))
    texts = [near, near + " one more", item + " " + prose(702, 50), prose(703, 80) + "\n" + passage,
             prose(704, 80) + "\n" + passage, prose(705, 200)]
    odd_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_each_stage_acts_and_keeps_the_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert not {1, 2, 5} & set(kept[0]) and {100, 101, 102, 103, 104, 105} <= set(kept[0])
    assert kept[1][103] == kept[0][103] and kept[1][104] == prose(704, 80)
    assert 100 in kept[2] and 101 not in kept[2]
    assert 102 not in kept[3] and {100, 103, 104, 105} <= set(kept[3])


def test_run_packs_what_is_left_and_takes_empty_tables(spark, data_dir, tmp_path):
    assert {100, 103, 104, 105} <= {r.doc_id for r in corpus_pipeline.run(spark, data_dir).collect()}
    empty = tmp_path / "empty"
    for t in ("documents", "benchmark"):
        spark.read.parquet(f"{data_dir}/{t}.parquet").where("false").write.parquet(
            f"{empty}/{t}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0


def test_long_passages_go_whatever_their_lines_are(spark, data_dir):
    passage = prose(730, 60)
    docs = spark.createDataFrame([(1, f"{prose(731, 90)} {passage}"), (2, f"{passage} {prose(732, 90)}")],
                                 "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
    assert {r.doc_id: r.text for r in docs.collect()} == {
        1: f"{prose(731, 90)} {passage}", 2: prose(732, 90)}


def test_null_and_repeated_ids_do_not_share_their_fate(spark, data_dir):
    near, item = prose(720, 300), prose(700, 60)
    rows = [(None, near), (None, near + " more"), (None, prose(721, 80)), (None, item), (7, item + " x"),
            (7, prose(722, 80)), (8, prose(723, 300)), (8, prose(723, 300) + " more"), (9, prose(723, 300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.drop_contaminated(spark, docs, data_dir)
    assert {tuple(r) for r in clean.collect()} == {r for r in rows if not (r[1] or "").startswith(item)}
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, data_dir).collect()]
    assert len(kept) == 5 and {rows[2], rows[5]} < set(kept)
    assert len({rows[0], rows[1]} & set(kept)) == len({rows[6], rows[7]} & set(kept)) == 1
