"""The corpus operators on small invented texts, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, host_rules
from tidemark.llm import near_dedup, packing, queries, repeats
from tidemark.llm.language import identify_language, learn_prototypes
from tidemark.llm.licenses import find_licenses, license_texts
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.packing import pack, plan_sequences, token_pieces
from tidemark.llm.repeats import WINDOW, remove_repeats
from tidemark.llm.suffixes import suffix_array
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokens import TextEncoder
from tidemark.llm.url_rules import UrlRule, judge_urls
from tidemark.llm.words import SLICE_BYTES, word_hashes

SCHEMA = "doc_id long, text string, source string, file string, part string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(words)]


def edited(words: list[str], seed: int, changes: int) -> list[str]:
    rng, out = random.Random(seed), list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = f"edit{rng.randrange(10**6)}"
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, edited copies, a shared passage, and odd ones."""
    base, passage = prose(1, 300), prose(2, 80)
    found = {k: " ".join(edited(base, k, k)) for k in range(0, 40)}
    found |= {50: " ".join(base), 51: " ".join(base), 60: None, 61: "", 62: " \n\t", 63: "one", 64: "one", 65: "é" * 400, 66: "ab " * 300}
    found |= {70 + k: " ".join(prose(70 + k, 60) + passage + prose(90 + k, 60)) for k in range(4)}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, v, f"s{k % 3}" if k % 7 else None, "x", "y") for k, v in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(docs):
    return docs.where("false")


def test_suffix_array_sorts_every_short_string():
    for size in range(8):
        for symbols in itertools.product(range(3), repeat=size):
            assert suffix_array(list(symbols)) == sorted(range(size), key=lambda k: symbols[k:])


def test_repeated_windows_go_byte_for_byte(docs, texts):
    raw = {k: (v or "").encode() for k, v in texts.items()}
    starts = Counter(v[k: k + WINDOW] for v in raw.values() for k in range(len(v) - WINDOW + 1))
    got = {r.id: r for r in remove_repeats(docs).collect()}
    assert got.keys() == raw.keys()
    for key, content in raw.items():
        gone = set()
        for k in range(len(content) - WINDOW + 1):
            if starts[content[k: k + WINDOW]] > 1:
                gone.update(range(k, k + WINDOW))
        kept = bytes(b for k, b in enumerate(content) if k not in gone)
        assert (got[key].kept, got[key].digest) == (kept, hashlib.sha256(kept).hexdigest())
    assert remove_repeats(empty(docs)).count() == 0


def test_passages_in_many_surroundings_are_never_compared_in_one_group(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "_BATCH_REGIONS", 2)
    compare, sizes = repeats._compare_regions, []

    def watched(regions):
        sizes.extend(r["count"] for r in regions.groupBy("anchor").count().collect())
        return compare(regions)

    monkeypatch.setattr(repeats, "_compare_regions", watched)
    passage = " ".join(prose(300, 60))
    quotes = {1000 + k: f"{' '.join(prose(301 + k, 40))} {'so ' * (k % 3)}{passage} {' '.join(prose(401 + k, 40))}" for k in range(30)}
    more = spark.createDataFrame([(k, v, "s", "x", "y") for k, v in quotes.items()], SCHEMA)
    test_repeated_windows_go_byte_for_byte(docs.union(more), texts | quotes)
    assert max(sizes, default=0) <= 2


def test_texts_are_joined_once_however_many_surroundings_a_passage_has(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_BATCH_REGIONS", 2)
    cut, count, calls = repeats._cut_regions, repeats._count_windows, []
    monkeypatch.setattr(repeats, "_cut_regions", lambda *args: calls.append("cut") or cut(*args))
    monkeypatch.setattr(repeats, "_count_windows", lambda *args: calls.append("count") or count(*args))
    passage = " ".join(prose(300, 60))
    quotes = [(k, f"{' '.join(prose(301 + k, 40))} {passage} {' '.join(prose(401 + k, 40))}") for k in range(8)]
    rows = remove_repeats(spark.createDataFrame(quotes, "doc_id long, text string")).collect()
    assert calls == ["cut", "count"]
    assert all(passage.encode() not in r.kept for r in rows)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, width):
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[k: k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()
    component = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width).collect()}
    assert got == {k: (len(v), component[k], component[k] == k) for k, v in sets.items()}
    assert near_duplicates(empty(docs)).count() == 0


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    encoder = TextEncoder(TOKENIZER, words_apart=False)
    write_token_files(docs, str(tmp_path / "tokens"), TOKENIZER, end_id=1, words_apart=True)
    rows, start = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect()), 0
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        assert bytes(r.ids) == encoder.encode(texts[r.doc_id]) + struct.pack("<I", 1)
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens


def test_words_encode_like_whole_texts():
    whole, apart = TextEncoder(TOKENIZER, False), TextEncoder(TOKENIZER, True)
    for text in ["It's 3.14, isn't it?", "A  b\t\x1cC d\n\n", "ΣΑΣ É é.", "<|endoftext|> x", "x), y.. z.,", "don't. 'll,"]:
        assert apart.encode(text) == whole.encode(text), text


def test_words_of_letters_skip_normalization():
    whole, apart = TextEncoder(TOKENIZER, False), TextEncoder(TOKENIZER, True)
    text = "Ünseen words, Straße naïveté!? łódź İzmir e\u0301te\u0301 don't 3rd ***"
    assert apart.encode(text) == whole.encode(text)
    apart._words._tokenizer = None
    assert apart.encode("lower Été Größe, words,") == whole.encode("lower Été Größe, words,")


def test_packing_needs_one_python_worker_per_task(spark, monkeypatch):
    plans, stage = [], packing.stage

    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, label)

    monkeypatch.setattr(packing, "stage", noted)
    docs = spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string")
    assert pack(token_pieces(docs, TOKENIZER, 64, end_id=0).drop("ids"), 64).count() == 2
    assert max(plan.count("MapInArrow") for plan in plans) == 1


def test_packing_fills_sequences_without_gaps(spark):
    lengths = [random.Random(3).choice([1, 5, 7, 30, 64, 63, 100]) for _ in range(500)]
    rows = pack(spark.createDataFrame(list(enumerate(lengths)), "id int, length long").repartition(4), 100).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert Counter(r.length for r in rows) == Counter(lengths)
    assert plan_sequences({60: 2, 40: 1, 30: 1, 10: 1}, 100) == [(1, {60: 1, 40: 1}), (1, {60: 1, 30: 1, 10: 1})]


def test_mix_meets_targets(spark):
    rows = [(k, f"text {k}", [None, "a", "b"][k % 3] if k % 10 else "c", 1 + k % 5) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words long")
    shares = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 30)], "source string, share int")
    mixed = mix_sources(docs, F.col("words"), F.lit(None), shares)
    sums = mixed.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in sums) == pytest.approx(sum(r[3] for r in rows))
    for r in sums:
        assert abs(r.taken - r.target) <= 5 and r.target <= 3 * r.size + 1e-6
    assert sorted(mixed.select("doc_id", "copies").collect()) == sorted(mixed.select("doc_id", "copies").collect())


def test_language_on_held_out_texts(spark):
    english, german = "the thing that they with there and ing ", "der nicht und schön eine über das ich "
    rng = random.Random(4)
    make = lambda s: " ".join(rng.choice(s.split()) for _ in range(30))
    rows = [(k, make(english if k % 2 else german), "en" if k % 2 else "de") for k in range(60)]
    learned = learn_prototypes(spark.createDataFrame(rows[:40], "doc_id int, text string, lang string"))
    odd = [(100, None, None), (101, "12 !?", None), (102, "", "en")]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows[40:] + odd, "doc_id int, text string, lang string"), learned).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows[40:])
    assert {got[k].lang_pred for k in (100, 101, 102)} == {"und"}


def test_text_measures_and_host_verdicts(spark):
    assert host_rules.measure_text("a b c a b c\nx #\n\nx #\n") == (10, 10, 2, 1, 6)
    assert host_rules.measure_text(None) == (0, 0, 0, 0, 0)
    rows = [("bad", True)] * 90 + [("bad", False)] * 10 + [("good", False)] * 200 + [(None, True)] + [("other", False)] * 50
    judged = host_rules.judge_hosts(spark.createDataFrame(rows, "source string, failed boolean"), ["failed"])
    assert judged.count() == len(rows)
    assert {r.source for r in judged.where("host_rejected and source is not null").collect()} == {"bad"}


def test_hosts_of_noise_and_of_repeated_lines_are_rejected(spark, tmp_path):
    # Made-up noise: every third character is a symbol. The repeated lines are few among many different words.
    texts = {
        "noise": lambda k: " ".join(f"{w[:4]}#$" for w in prose(k, 80)),
        "lines": lambda k: "\n".join([" ".join(prose(k, 90)), *["read on"] * 3, " \t"]),
        "prose": lambda k: "\n".join([" ".join(prose(k, 90)), "read on", "", "read on", "the end", "of it"]),
    }
    rows = [(1000 * n + k, host, make(k)) for n, (host, make) in enumerate(texts.items()) for k in range(40)]
    spark.createDataFrame(rows, "doc_id int, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.host_quality(spark, str(tmp_path)).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if r.kept} == set(range(2000, 2040))


def test_url_rules(spark):
    rules = [UrlRule("allow", "org", "/"), UrlRule("block", "a.org", "/x/1"), UrlRule("block", "a.org", "/x/")]
    urls = {"http://A.org/x/12?q": "a.org/x/1", "https://b.a.org/x/2": "a.org/x/", "http://ba.org/x/1": "org/", "http://a.org": None,
            "a.org/x/": None, None: None, "http://a.com/org/": None}
    got = {r.url: r.rule for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert got == urls


def test_licenses_are_found_in_edited_form(spark):
    notice = "Permission is granted to anyone to use this invented text for any purpose and to change it freely without any fee"
    changed = notice.replace("fee", "charge")
    rows = [(1, " ".join(prose(5, 500)) + "\n" + changed + "\n" + " ".join(prose(6, 70))), (2, " ".join(prose(7, 90))), (3, None), (4, notice)]
    got = {r.id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id int, text string"), {"own": notice}).collect()}
    assert set(got) == {1, 4} and got[4].containment == 1 and got[1].first_word == 500


def test_common_license_texts_and_headers_are_found(spark, tmp_path):
    known = license_texts()
    comment = lambda text, mark: "\n".join(f"{mark} {line}" for line in text.splitlines())
    # Made-up source files under reworded headers.
    apache = known["apache-2.0-header"].replace("You may obtain", "You can obtain").replace("this file", "this module")
    gpl = known["gpl-2.0-header"].replace("This program is free", "Example is free")
    rows = {
        1: "#!/bin/sh\n" + comment(apache, "#") + "\necho done", 2: "/*\n" + comment(gpl, " *") + "\n */\nint x;",
        3: "Copyright (c) 2020 A. Nobody\n\n" + known["mit-text"], 4: known["bsd-3-clause-text"], 5: known["bsd-2-clause-text"],
        6: known["gpl-2.0-header"] + " ".join(prose(8, 2000)) + " " + known["gpl-3.0-header"], 7: " ".join(prose(9, 3000)),
    }
    spark.createDataFrame(list(rows.items()), "doc_id int, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.doc_id, r.license) for r in queries.license_notices(spark, str(tmp_path)).collect())
    assert got == [(1, "apache-2.0-header"), (2, "gpl-2.0-header"), (3, "mit-text"), (4, "bsd-3-clause-text"),
                   (5, "bsd-2-clause-text"), (6, "gpl-2.0-header"), (6, "gpl-3.0-header")]


def test_fingerprints_estimate_resemblance(docs, texts):
    rows = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("a")).where("doc_id in (0, 10, 60, 62)")
    pairs = rows.crossJoin(rows.toDF("other", "b")).select("doc_id", "other", fingerprints.resemblance(F.col("a"), F.col("b")).alias("r"))
    got = {(r.doc_id, r.other): r.r for r in pairs.collect()}
    sets = {k: {tuple(texts[k].split()[i: i + 5]) for i in range(296)} for k in (0, 10)}
    assert got[0, 10] == pytest.approx(len(sets[0] & sets[10]) / len(sets[0] | sets[10]), abs=0.15)
    assert got[60, 62] == got[0, 0] == 1 and got[0, 60] == 0


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    """Chains of edited copies are joined across blocks although their ends are unlike each other."""
    monkeypatch.setattr(near_dedup, "_BLOCK", 4)
    rows = []
    for chain in range(3):
        words = prose(200 + chain, 200)
        for step in range(14):
            words = words[:step * 5] + [f"new{chain}x{step}x{k}" for k in range(5)] + words[step * 5 + 5:]
            rows.append((100 * chain + step, " ".join(words)))
    sets = {k: set(zip(*(v.split()[n:] for n in range(5)))) for k, v in rows}
    least = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.component_id for r in got} == least
    assert set(least.values()) == {0, 100, 200}


def test_long_pieces_get_places_of_their_own(spark):
    rows = spark.createDataFrame([(1, 40_000), (2, 100), (3, 25_000), (4, 100)], "doc_id long, length long")
    spans = sorted((r.sequence_id, r.offset, r.offset + r.length) for r in pack(rows, 65_536).collect())
    assert all(b[0] > a[0] or b[1] == a[2] for a, b in zip(spans, spans[1:])) and max(s[2] for s in spans) <= 65_536


def test_columns_named_like_inner_ones_survive(spark):
    names = ["_key", "_name", "_epochs", "row", "rank", "part", "_size"]
    docs = spark.range(50).selectExpr("id as doc_id", "concat('text ', id) as text", "'a' as source", *(f"id * {k + 2} as {c}" for k, c in enumerate(names)))
    shares = spark.createDataFrame([("a", 1)], "source string, share int")
    for out in (mix_sources(docs, F.lit(3), F.lit(1), shares), pack(docs.withColumn("length", F.col("doc_id") + 1), 64)):
        assert all(r[c] == r.doc_id * (k + 2) for r in out.collect() for k, c in enumerate(names))
        assert out.count() == 50


def test_long_texts_hash_like_short_ones():
    words = prose(4, 300_000)
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    hashes, first = word_hashes(data, np.array([0, len(data)]), fold_case=False)
    alone = {w: word_hashes(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w.encode())]), False)[0][0] for w in set(words)}
    assert len(data) > SLICE_BYTES and first.tolist() == [0, len(words)]
    assert hashes.tolist() == [alone[w] for w in words]
