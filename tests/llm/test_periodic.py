"""Periodic runs on small invented texts, against a brute-force search."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.periodic import collapse_runs


def runs_by_hand(words: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period; stretches that also have a smaller one are left out."""
    found, n = [], len(words)
    for q in range(1, n // 3 + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            part = words[start:j]
            if length >= max(min_words, 3 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((start, length, q))
            i = max(j, i) + 1
    return sorted(found)


def invented(seed: int) -> str:
    """Words of a tiny vocabulary with loops in them."""
    rng = random.Random(seed)
    out: list[str] = []
    while len(out) < rng.randint(0, 400):
        root = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 40))]
        out += (root * rng.randint(1, 6))[: rng.randint(1, 150)]
    return rng.choice([" ", "\n", " \t "]).join(out)


@pytest.mark.parametrize("min_words", [3, 10, 24])
def test_runs_match_brute_force(spark, min_words):
    texts: dict[int, str | None] = {k: invented(k) for k in range(150)}
    texts |= {200: None, 201: "", 202: " \n ", 203: "a", 204: "é " * 500, 205: ("x y " * 40 + "z ") * 9}
    docs = spark.createDataFrame([(k, v, "x", [1]) for k, v in texts.items()], "doc_id long, text string, id string, runs array<int>")
    got = {r.id: r for r in collapse_runs(docs, min_words=min_words).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        words = (text or "").split()
        expected = runs_by_hand(words, min_words)
        assert [tuple(r) for r in got[key].runs] == expected
        gone = {k for start, length, q in expected for k in range(start + q, start + length)}
        assert got[key].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[key].n_words == len(words)


def test_a_very_long_text_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "word " * 1_500_000)], "doc_id long, text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 1_500_000, 1)] and row.collapsed == "word"
    assert collapse_runs(docs.where("false")).count() == 0
