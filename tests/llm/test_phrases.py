"""Mined phrases on small invented texts, against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tidemark.llm.phrases import frequent_partitions, mine_phrases, route_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def phrases_by_hand(rows, max_words=3, min_count=10, percent=50, top=2000):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        sizes[lang] += 0
        folded = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", folded):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[k: k + size]) for k in range(len(words) - size + 1))
    out = set()
    for lang, found in counts.items():
        common = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in common.items():
            longer = (b for q, b in common.items() if len(q) > len(p) and any(q[k: k + len(p)] == p for k in range(len(q))))
            if any(100 * b >= percent * a for b in longer):
                continue
            cuts = [(1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


def invented(seed: int) -> str:
    rng = random.Random(seed)
    words = ["Ab", "ab", "c", "dé", "É", "f#", "g", "h"]
    return "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t ", ", ", "\n", "!"]) for _ in range(rng.randint(0, 200)))


def test_phrases_match_plain_counting(spark):
    rows = [(invented(k), [None, "en", "de", ""][k % 4]) for k in range(60)]
    rows += [(None, "en"), ("", None), ("only one word", "fr"), ("new york city " * 3000, "en"), ("big apple. " * 50, "de")] + [("same row here", "it")] * 12
    docs = spark.createDataFrame([(k, *row, "x", 1) for k, row in enumerate(rows)], SCHEMA).repartition(5)
    for settings in ({}, {"max_words": 4, "min_count": 3, "top": 7}):
        got = mine_phrases(docs, **settings)
        assert {tuple(r) for r in got.collect()} == phrases_by_hand(rows, **settings)
    assert mine_phrases(docs.where("false")).count() == 0


def test_routed_rows_do_not_grow_with_the_groups(spark):
    docs = spark.createDataFrame([(["en", "de"][k % 2], " ".join(f"w{k * j % 9973}" for j in range(400))) for k in range(60)], "lang string, text string")
    few, many = (route_phrases(docs, 2, groups) for groups in (8, 1024))
    assert few.count() == many.count()
    assert few.selectExpr("sum(aggregate(runs, 0, (a, b) -> a + b)) = sum(size(counts))").first()[0]


def test_only_heavy_equal_partitions_are_found():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 6, (3, 4000)).astype(np.uint64)
    weights = rng.integers(1, 4, 4000)
    expected = Counter()
    for column, weight in zip(keys.T.tolist(), weights.tolist()):
        expected[tuple(column)] += weight
    at, totals = frequent_partitions(keys, weights, 40)
    assert {tuple(keys[:, k].tolist()): t for k, t in zip(at, totals)} == {k: v for k, v in expected.items() if v >= 40}
