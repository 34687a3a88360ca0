"""Benchmark passages in documents, against a search of every window at every place."""

from __future__ import annotations

import random

import pytest

from geocount.llm import decontamination


def _expected(text, items, window):
    own, hit, found = (text or "").split(), set(), set()
    for item, wanted in items:
        wanted = wanted.split()
        size = min(window, len(wanted))
        for w in range(len(wanted) - size + 1 if size else 0):
            for k in range(len(own) - size + 1):
                if own[k : k + size] == wanted[w : w + size]:
                    hit.update(range(k, k + size))
                    found.add(item)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("window", [5, 13])
def test_hits_match_a_search_of_every_window(spark, window):
    """Few different words, so that shingles repeat within and across texts made up for the test."""
    rng = random.Random(window)
    text = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 4, 5, 6, 12, 13, 14, 40]))) for i in range(40)]
    items += [(100 + i, items[0][1] + " " + items[8][1]) for i in range(3)]
    docs = [(i, text(rng.choice([0, 1, 3, 5, 13, 30, 80]))) for i in range(60)]
    docs += [(60 + i, f"x {text(20)} {items[i % 40][1]} y {items[-1][1]}") for i in range(40)]
    docs += [(200, None), (None, docs[-1][1]), (7, docs[7][1])] + [(300, docs[-1][1])] * 30
    found = decontamination.find_benchmark_text(
        spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, key string"),
        spark.createDataFrame(items, "item_id long, text string"),
        window=window,
    )
    assert found.columns == ["doc_id", "text", "key", "n_words", "hits", "item_ids"]
    rows = found.withColumn("n_hit", decontamination.hit_words()).collect()
    assert len(rows) == len(docs) and {r.key for r in rows} == {"own"}
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids) == _expected(row.text, items, window), row.text
        assert all(a.end < b.start for a, b in zip(row.hits, row.hits[1:]))


def test_empty_tables_and_long_texts(spark):
    docs = spark.createDataFrame([(1, "word " * 300_000 + "the one passage that counts"), (2, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the one passage that counts")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, items, keep=["doc_id"]).collect()}
    assert [tuple(h) for h in found[1].hits] == [(300_000, 300_005)] and found[2].hits == []
    assert all(r.hits == [] for r in decontamination.find_benchmark_text(docs, items.limit(0)).collect())
    assert decontamination.find_benchmark_text(docs.limit(0), items).count() == 0
