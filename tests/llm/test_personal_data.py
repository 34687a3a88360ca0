"""The tagger finds what the patterns miss and nothing inside longer tokens; all data are made up for the test."""

from __future__ import annotations

import random

import pytest

from geocount.llm import personal_data


def test_only_whole_tokens_count():
    alone = lambda kind, text, part: personal_data.stands_alone(kind, text, text.index(part), text.index(part) + len(part))
    assert alone("phone", "call 555 010 9999 now", "555 010 9999")
    assert alone("phone", "call (555) 010-9999.", "(555) 010-9999")
    assert not alone("phone", "id 1234555010999977", "5550109999")
    assert not alone("phone", "hash 9f5550109999e", "5550109999")
    assert not alone("phone", "at 2022-04-15-5550109999", "5550109999")
    assert not alone("phone", "ten a1 b2 c3 d4 e5 f6 g7 h8 i9", "1 b2 c3 d4 e5 f6 g7 h8 i9")


def test_parts_cut_off_by_windows_are_joined():
    parts = [("email", 5, 64, True), ("email", 32, 80, True), ("email", 64, 80, False), ("phone", 64, 80, False), ("email", 90, 99, False)]
    assert set(personal_data._joined(parts)) == {("email", 5, 80), ("phone", 64, 80), ("email", 90, 99)}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    words = lambda n: " ".join(rng.choice(["river", "stone", "the", "of", "Tree", "runs", "and", "light"]) for _ in range(n))
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    phone = lambda: f"{rng.randint(1, 99)} {digits(3)} {digits(3)} {digits(4)}"
    known = [f"{words(8)} +{phone()} {words(5)}" for _ in range(300)]
    clean = [f"{words(6)} {rng.choice([digits(4), digits(22), 'x' + digits(11) + 'f', digits(3) + ',' + digits(3)])} {words(6)}" for _ in range(300)]
    missed = [(a := words(30) + " ", b := phone(), f"{a}{b} {words(4)}") for _ in range(60)]
    return known, clean, missed


def test_planted_numbers_without_their_sign_are_found(spark, corpus):
    known, clean, missed = corpus
    texts = [*known, *clean, *(t for _, _, t in missed), None, "", "7" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    first = len(known) + len(clean)
    found = [any(s.start == len(a) and s.end == len(a) + len(b) for s in spans[first + i]) for i, (a, b, _) in enumerate(missed)]
    assert sum(found) >= 0.7 * len(missed)
    assert sum(len(spans[i]) for i in range(len(known), first)) <= 0.02 * len(clean)
    assert all(not spans[i] for i in range(len(texts) - 3, len(texts)))
