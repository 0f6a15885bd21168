"""Text scores on small invented texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.language_model import _group_count, _grouped_pairs, _seat, score_texts

SCHEMA = "doc_id long, text string, learn boolean, ids string, score int"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented sentences in which each word has a few followers, and odd texts."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    follows = {w: rng.sample(words, 4) for w in words}

    def sentence() -> str:
        out = [rng.choice(words)]
        while len(out) < 60:
            out.append(rng.choice(follows[out[-1]]))
        return " ".join(out).replace("w1", "W1")

    return {k: sentence() for k in range(400)} | {500: None, 501: "", 502: " \n", 503: "unseen ünseen", 505: "w1 " * 100_000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, v, None if k == 503 else k % 5 != 0, "x", 1) for k, v in texts.items()]
    return spark.createDataFrame([*rows, (501, "w2", False, None, None)], SCHEMA).repartition(3, "doc_id").sortWithinPartitions("doc_id", "text")


def test_scores_beat_word_frequencies_on_held_out_texts(docs, texts):
    got = score_texts(docs, F.col("learn")).collect()
    assert sorted(r.id for r in got) == sorted([*texts, 501])
    counts = Counter()
    for key, text in texts.items():
        if key % 5 != 0 and key != 503:
            counts.update([*(text or "").lower().split(), "\n"])
    total, kinds = sum(counts.values()), len(counts)
    for row in got:
        if row.id == 501:
            continue
        tokens = [*(texts[row.id] or "").lower().split(), "\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        assert row.base_score == pytest.approx(base, rel=1e-5)
        assert row.score < 0
    held_out = [r for r in got if r.id < 400 and r.id % 5 == 0]
    # Four followers a word: log10(4) a token is the best that any model can do.
    per_token = sum(r.score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert -math.log10(4) * 1.35 < per_token < -math.log10(4)
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) / 2
    assert sorted(map(tuple, score_texts(docs, F.col("learn")).collect())) == sorted(map(tuple, got))


def test_empty_and_unlearned_tables(docs):
    assert score_texts(docs.where("false"), F.col("learn")).count() == 0
    rows = score_texts(docs.where("doc_id < 5"), F.lit(False)).collect()
    assert len(rows) == 5 and all(r.train_tokens == r.n_known == 0 and math.isfinite(r.score) for r in rows)


def test_groups_hold_no_more_for_texts_without_their_words(spark):
    texts = [(k, " ".join(f"w{(k * j) % 997}" for j in range(1, 6)), True) for k in range(2000)]
    rows = spark.createDataFrame(texts, "id long, text string, learn boolean").coalesce(1)

    def size(groups: int) -> int:
        found = [r.asDict(recursive=True) for r in _grouped_pairs(rows, np.zeros(0, np.uint64), groups).collect()]
        parts = [part for row in found for part in (row, *row["slices"])]
        return sum(len(v) for part in parts for v in part.values() if isinstance(v, bytes | bytearray))

    assert size(400) < 1.5 * size(40)


def test_larger_tables_have_as_many_groups_until_these_are_full():
    assert _group_count(0) == 1
    assert _group_count(30_000_000) == _group_count(200_000_000)
    assert _group_count(5_000_000_000) == 10_000


@pytest.mark.parametrize("customers,mass", [(10, 0.5), (400, 3.0)])
def test_customers_take_as_many_tables_as_when_seated_one_by_one(customers, mass):
    rng, by_hand = np.random.default_rng(1), []
    for _ in range(1500):
        tables = 1
        for seated in range(1, customers):
            tables += rng.random() < mass / (mass + seated - 0.6 * tables)
        by_hand.append(tables)
    drawn = _seat(rng, np.full(1500, customers), np.full(1500, mass), 0.6)
    assert drawn.mean() == pytest.approx(np.mean(by_hand), rel=0.06)
