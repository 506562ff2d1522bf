from opinari.operators import ranking


def test_positions_over_many_slots(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SLOT_ROWS", 700)
    monkeypatch.setattr(ranking, "SAMPLED", 20)
    # A third of the rows share one key, and some have none.
    df = spark.range(20000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 50 > 0 THEN id % 977 END AS k")
    numbered, total = ranking.with_position(df, ["k", "id"])
    rows = numbered.collect()
    assert total == 20000 and numbered.columns == ["id", "k", "position"]
    assert [r.position for r in rows] == list(range(1, 20001))
    order = [(-1 if r.k is None else r.k, r.id) for r in rows]
    assert order == sorted(order, reverse=True)
    assert ranking.with_position(df.where("false"), ["k"])[1] == 0
