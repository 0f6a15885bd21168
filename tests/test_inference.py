"""Class scores and batched model calls with small deterministic models."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.plans import inference as inf


def test_top_classes_ties_and_invalid_vectors(spark):
    df = spark.createDataFrame(
        [(1, [1.0, 3.0, 3.0, 0.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [2.0]), (1, [0.0, 0.0])],
        "vec_id bigint, embedding array<float>",
    )
    got = sorted(tuple(r) for r in inf.top_n_classes(df, "embedding", 2, ["vec_id"]).collect())
    e = [math.exp(x - 3) for x in (1, 3, 3, 0)]
    p3 = e[1] / sum(e)
    assert [g[:3] for g in got] == [(1, 1, 0), (1, 1, 1), (1, 2, 1), (1, 2, 2), (6, 1, 0)]
    assert got[1][3] == pytest.approx(p3) and got[3][3] == pytest.approx(p3)
    assert got[0][3] == pytest.approx(0.5) and got[2][3] == pytest.approx(0.5)
    assert got[4][3] == pytest.approx(1.0)


def test_label_text(spark):
    df = spark.createDataFrame([([{"class_index": 3, "prob": 0.12345}, {"class_index": 10, "prob": 0.5}],)],
                               "top array<struct<class_index:int,prob:double>>")
    r = df.select(inf.label_classes(F.col("top")).alias("a"), inf.label_classes(F.col("top"), with_probs=False).alias("b")).first()
    assert r["a"] == "class_3[0.1235], class_10[0.5000]"
    assert r["b"] == "class_3, class_10"


class Upper:
    """Text model returning the upper-cased text as label; fails on 'boom'."""

    def __call__(self, texts):
        if any(t == "boom" for t in texts):
            raise RuntimeError("model failed")
        return [{"label": t.upper(), "score": float(len(t))} for t in texts]


class Echo:
    def __call__(self, chats, max_tokens=256):
        return [" ".join(" | ".join(m["content"] for m in c).split()[:max_tokens]) for c in chats]


def test_enrich_text_batches_errors_and_collisions(spark):
    df = spark.createDataFrame([(i, None if i == 3 else ("boom" if i == 5 else f"t{i}"), "kept") for i in range(12)],
                               "id int, text string, score string").repartition(3)
    for size in (1, 4, 50):
        got = {r["id"]: r for r in inf.enrich_text(df, "text", Upper, max_chars=4, batch_size=size).collect()}
        assert got[1]["label"] == "T1" and got[1]["score"] == "kept"
        assert got[3]["label"] == ""
        assert got[5]["label"] is None and "model failed" in got[5]["error"]
        assert got[11]["label"] == "T11" and got[11]["error"] is None
    truncated = inf.enrich_text(df.filter("id = 11"), "text", Upper, max_chars=2).first()
    assert truncated["label"] == "T1"
    empty = df.limit(0)
    assert inf.enrich_text(empty, "text", Upper).count() == 0


def test_complete_prompts_and_chats(spark):
    prompts = spark.createDataFrame([(1, "a b c"), (2, "d")], "n int, prompt string")
    got = {r["n"]: r["reply"] for r in inf.complete_prompts(prompts, "prompt", Echo, max_tokens=2).collect()}
    assert got == {1: "a b", 2: "d"}


class Sizes:
    def __call__(self, images):
        return [[len(b) / 10.0, 1 - len(b) / 10.0] for b in images]


def test_score_images_in_batches(spark):
    files = spark.createDataFrame([(f"f{i}", bytes(range(i))) for i in range(7)], "path string, content binary")
    got = {r["path"]: r["probs"] for r in inf.score_images(files, Sizes, batch_size=3).collect()}
    assert got["f4"] == pytest.approx([0.4, 0.6])
    assert len(got) == 7


def test_batches_are_slices_of_the_incoming_rows():
    """A model's batch must not cost the memory of all rows that arrive with it."""
    batches = [pa.record_batch({"text": pa.array([f"{b}-{k}" for k in range(n)], pa.string())}) for b, n in enumerate((100_000, 3, 0, 5))]
    before = pa.total_allocated_bytes()
    cut = list(inf._batched(iter(batches), 16))
    assert pa.total_allocated_bytes() - before < batches[0].nbytes / 10
    assert {len(t) for t in cut[:-1]} == {16} and len(cut[-1]) == 100_008 % 16
    assert [t for c in cut for t in c["text"].to_pylist()] == [t for b in batches for t in b["text"].to_pylist()]
