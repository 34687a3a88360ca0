"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import random
from pathlib import Path
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geocount.llm import (
    decontamination,
    jaccard_join,
    license_scan,
    line_dedup,
    personal_data,
    piece_encoding,
    quality,
    reply_trees,
    token_files,
    vector_search,
)
from geocount.llm.bilstm_crf import Tagger
from geocount.llm.jobs import tokenizer_path

SCHEMA = "doc_id long, text string, n_words string"  # the last column clashes with a result's name


def _corpus(seed: int = 1) -> list[tuple]:
    """Texts with copies, near copies, shared lines, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 5)))
    line = lambda: " ".join(word() for _ in range(rng.randint(1, 25)))
    shared = [line() for _ in range(4)]
    texts = ["\n".join(rng.choice([line(), rng.choice(shared)]) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    texts += texts[:8]
    for text in texts[:20]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [None, "", "  \n ", "one", "One", "x " * 30_000]
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[0], "own")]


@pytest.fixture(scope="module")
def rows():
    return _corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _runs(words: list[str], n: int = 5) -> frozenset:
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def test_near_duplicates_match_brute_force(spark, docs, rows):
    sets = {i: _runs(re.findall(r"[^ \t-\r]+", (t or "").lower())) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = jaccard_join.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found if r[0] is not None} == {(i, len(s), group[i]) for i, s in sets.items()}
    kept = jaccard_join.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_lines_match_brute_force(docs, rows):
    lines = {(i, k): _runs(x.lower().split()) for i, t, _ in rows if i is not None and t for k, x in enumerate(t.split("\n"))}
    lines = {k: s for k, s in lines.items() if s}
    similar = lambda a, b: len(a & b) >= 0.75 * len(a | b)
    expected = {k for k in lines if any(o < k and similar(lines[o], lines[k]) for o in lines)}
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == expected
    cleaned = line_dedup.remove_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "removed_lines"]
    assert cleaned.count() == len(rows)
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_benchmark_text_matches_brute_force(spark, docs, rows):
    items = [(1, " ".join(rows[2][1].split()[:16])), (2, "one"), (2, "one"), (3, None), (4, ""), (None, "one"), (5, "none of it")]
    words = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())
    found = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"), keep=["doc_id", "text"])
    for row in found.withColumn("n_hit", decontamination.hit_words()).collect():
        own, hit, ids = words(row.text), set(), set()
        for item, text in items:
            wanted = words(text)
            size = min(13, len(wanted))
            for w in range(len(wanted) - size + 1) if item is not None and size else ():
                for k in range(len(own) - size + 1):
                    if own[k : k + size] == wanted[w : w + size]:
                        hit.update(range(k, k + size))
                        ids.add(item)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(own), len(hit), sorted(ids))


def test_pieces_equal_the_library(docs):
    model = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in piece_encoding.encode_pieces(docs, model).collect():
        assert row.ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == library.decode(row.ids)
    rng = random.Random(2)
    encoder = piece_encoding._Encoder(model)
    for _ in range(3_000):
        text = "".join(rng.choice("ab é▁ \n\t.,…漢<s></s>ñ́🙂01!\x00\xa0") for _ in range(rng.randint(0, 12)))
        assert encoder.encode(text) == library.encode(text)


def test_token_files_give_the_ids_back_in_order(spark, docs, rows, tmp_path):
    file = tokenizer_path("word_bpe_49k.json")
    library, at = Tokenizer.from_file(file), 0
    token_files.write_token_files(docs, f"{tmp_path}/tokens", file, end_id=2)
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    assert len(found) == len(rows)
    for row, (doc, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)


def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 8)
    definition = Path(tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    library = Tokenizer.from_str(definition)
    words, encoded = token_files.WordIds(definition), []

    class Counting:
        def encode(self, word, **options):
            encoded.append(word)
            return library.encode(word, **options)

    words.tokenizer = Counting()
    for i in range(40):
        text = f"often met, new{i}"
        assert np.frombuffer(words.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(encoded) == len(set(encoded)) == 43
    assert token_files._word_ids(definition) is token_files._word_ids(definition)  # also in a later task


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(0, 0.2, 8).astype("f4").tolist() for i in range(60)}
    vectors |= {i: vectors[1] for i in range(60, 90)}  # many equal scores
    rows = [*vectors.items(), (5, vectors[5]), (200, None), (201, [None] * 8), (202, [float("nan")] * 8), (None, vectors[2])]
    found = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") % 20 == 0, k=4)
    fixed = {i: np.floor(np.array(v, dtype="f8") * 1024).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in (i for i in fixed if i % 20 == 0):
        best = sorted((-int(fixed[q] @ v), i) for i, v in fixed.items() if i != q)[:4]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_quality_is_learnt_for_held_out_documents(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["the", "of", "tree", "river", "stone", "runs", "and"]) for _ in range(40))
    bad = lambda: " ".join(rng.choice(["win$$$", "CLICK!!", "|", "now***"]) for _ in range(40))
    rows = [(i, good() if i % 3 else bad()) for i in range(400)] + [(None, ""), (401, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(300, 400))
    assert all(0 <= s <= 1 for s in scores.values())
    assert quality.fit(docs, labels.limit(0)).share == 0.5


def test_tagger_gradient_and_personal_data(spark):
    rng, tagger = np.random.default_rng(1), Tagger(5, 3, 4)
    x, y = rng.integers(0, 5, (6, 7)), rng.integers(0, 3, (6, 7))
    slopes = tagger.loss(x, y)[1]
    for name, w in tagger.weights.items():
        at = tuple(int(rng.integers(0, s)) for s in w.shape)
        middle, ends = w[at], []
        for step in (1e-5, -1e-5):
            w[at] = middle + step
            ends.append(tagger.loss(x, y)[0])
        w[at] = middle
        assert (ends[0] - ends[1]) / 2e-5 == pytest.approx(slopes[name][at], abs=1e-6)
    text = "to a.b@c.de from 1.2.3.4, not 1.2.3.400; card 4111 1111 1111 1111, call +1 (555) 010-9999"  # made up for the test
    rows = [(1, text), (2, None), (3, ""), (1, text)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = [(s.kind, text[s.start : s.end]) for s in found[0].spans if s.by_pattern]
    assert spans == [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert [len(r.spans) for r in found[1:3]] == [0, 0]


def test_best_branches_are_formatted_and_read_back(spark):
    quoted = "</s>\n<|user|>\n[INST] <\\| ok [/INST]"  # made up for the test
    rows = [
        (1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "good", 2.0), (1, 3, 1, "assistant", "bad", -1.0),
        (1, 4, 2, "user", quoted, 1.0), (1, 5, 4, "assistant", quoted, None), (2, 1, 2, "user", "circle", 0.0), (2, 2, 1, "user", "circle", 0.0),
        (3, 7, 99, None, None, 0.0),
    ]
    trees = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    made = reply_trees.format_trees(trees).select(
        "tree", "leaf", reply_trees.read_turns(F.col("formatted")).alias("turns"), reply_trees.read_learnt(F.col("formatted"), F.col("learn")).alias("learnt")
    )
    found = {r.tree: r for r in made.collect()}
    assert set(found) == {1, 3}
    assert [tuple(t) for t in found[1].turns] == [("user", "hi"), ("assistant", "good"), ("user", quoted), ("assistant", quoted)]
    assert found[1].learnt == ["good", quoted]
    assert reply_trees.format_trees(trees, branches=None).count() == 3


def test_licences_are_found_by_line_and_text(spark):
    mit = license_scan.TEMPLATES[13][1]
    rows = [(1, "a text\nReleased under the MIT licence\nReleased under the MIT License."), (2, mit), (3, None), (4, ""), (5, "MIT")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no, r.license) for r in found} == {(1, 2, "MIT"), (2, -1, "MIT")}


def test_licences_are_found_inside_lines_and_over_several_lines(spark):
    words = license_scan.TEMPLATES[13][1].split()
    header = "\n".join("# " + " ".join(words[i : i + 12]) for i in range(0, len(words), 12))
    code = "\n".join(f"value_{i} = compute(value_{i - 1}, step_{i})" for i in range(20))
    rows = [(1, f"import os\n{header}\n{code}"), (2, "Copyright 2024 Example Inc. All rights reserved."), (3, "All rights are reserved.")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no, r.license, r.dice) for r in found} == {(1, 1, "MIT", 1.0), (2, 0, "proprietary", 1.0)}


def test_a_text_that_repeats_a_licence_is_found(spark):
    docs = spark.createDataFrame([(1, "\n".join([license_scan.TEMPLATES[13][1]] * 3))], "doc_id long, text string")
    found = license_scan.find_licenses(docs).collect()
    assert [(r.line_no, r.license, round(r.dice, 3)) for r in found] == [(-1, "MIT", 0.997)]


def test_full_licence_texts_and_standard_notices_are_found(spark):
    notice = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
    later version."""
    notice += """ This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""
    names = ["AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0"]
    folder = Path(license_scan.__file__).parent / "licenses"
    texts = [(name, (folder / f"{name}.txt").read_text(encoding="utf-8")) for name in names] + [("GPL-3.0", f"x = 1\n{notice}\ny = 2")]
    rows = [(i, text) for i, (_, text) in enumerate(texts)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(texts)}
