"""Tables written on the way to a result."""

from __future__ import annotations

from geocount.llm import stored


def test_rows_of_many_ids_are_found_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(stored, "BROADCAST_ROWS", 10)
    plans, write = [], stored.stored
    monkeypatch.setattr(stored, "stored", lambda df, name: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, name))[1])
    texts = spark.range(100).selectExpr("id % 90 as doc", "concat('text ', id) as text")
    ids = spark.range(0, 100, 4).toDF("doc")
    found = stored.rows_of(texts, ids, "some-texts")
    assert sorted(r.text for r in found.collect()) == sorted(f"text {i}" for i in range(100) if i % 90 % 4 == 0)
    assert len(plans) == 3 and not any("hashpartitioning" in p for p in plans)
