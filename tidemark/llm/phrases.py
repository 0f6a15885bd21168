"""Phrases whose words occur together more often than their parts would by chance.

Every word of a text is a suffix pointer: it stands for the words that follow it up to the end of its piece, a stretch
without punctuation or line end. The pointers are counted for each length of phrase:

1. Equal phrases of a slice of texts are merged, and the rest are routed to groups by a hash of their leading words, so
   that all occurrences of a phrase meet.
2. A group sorts its pointers by a multikey three-way quicksort: language first, then word by word up to the phrase's
   length. A partition with fewer than ``min_count`` occurrences cannot hold a frequent phrase and is abandoned. The
   size of a partition that is equal in all words is the phrase's count.

There are several groups for each of the session's shuffle partitions, and more where they would pass a fixed number of words,
so a group fits in memory for any input. A frequent phrase reaches its group once per slice at most. Slices deal their phrases
into a fixed number of shares, of which a group takes several, so the rows to route grow with the texts and not also with the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.words import RollingHash, mix, shingle_hashes, text_slices, word_bounds
from tidemark.session import ship_library

UNKNOWN_LANGUAGE = "und"

_SLICE = 2 << 20
_GROUP_WORDS = 600_000
_SHARES = 4096
_BREAKS = ".,;:!?\n\v\f\r"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_BREAK = np.zeros(256, bool)
_BREAK[list(_BREAKS.encode())] = True
_SEPARATOR = _BREAK.copy()
_SEPARATOR[[ord(" "), ord("\t")]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def _take_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given byte ranges one after another, and where each ends."""
    ends = np.cumsum(sizes)
    at = np.repeat((starts - ends + sizes).astype(np.int32), sizes)
    at += np.arange(len(at), dtype=np.int32)
    return data[np.minimum(at, len(data) - 1, out=at)], ends


def _slice_phrases(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, max_words: int) -> Iterator[tuple[int, np.ndarray, ...]]:
    """For each length: the different phrases with their language, hash, count and bytes, each word followed by a space."""
    starts, ends, first = word_bounds(data, offsets, _SEPARATOR)
    if not len(starts):
        return
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    passed = np.concatenate([[0], np.cumsum(_BREAK[data])])
    follows = (passed[starts[1:]] == passed[ends[:-1]]) & (text[1:] == text[:-1])
    words = RollingHash(data, fold_case=True).ranges(starts, ends)
    joined, after = _take_ranges(_LOWER[data], starts, ends - starts + 1)
    joined[after - 1] = ord(" ")
    before = after - (ends - starts + 1)
    hashes, whole = mix(words + langs[text].astype(np.uint64) * _FACTOR), np.ones(len(words), bool)
    for size in range(1, max_words + 1):
        if size > 1:
            hashes, whole = mix(hashes[:-1] * _FACTOR + words[size - 1:]), whole[:-1] & follows[size - 2:]
        at = np.flatnonzero(whole)
        keys, places, counts = np.unique(hashes[at], return_index=True, return_counts=True)
        at = at[places]
        yield size, langs[text[at]], keys, counts, before[at], after[at + size - 1] - before[at], joined


def frequent_partitions(keys: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """One pointer of every set of equal columns of ``keys`` that weighs at least ``least``, and that weight.

    All partitions take one step of the quicksort at a time: each is split by its middle pointer's word into
    smaller, equal and greater ones, and the equal part goes on to the next word.
    """
    mixed = np.zeros(keys.shape[1], np.uint64)
    for row in keys:
        mixed = mix(mixed * _FACTOR + row)
    start = (mixed & np.uint64(0xFFFF)).astype(np.uint16)
    pointers = np.argsort(start, kind="stable")
    codes, depth = start[pointers].astype(np.int64), np.zeros(1 << 16, np.int64)
    found, totals = [], []
    while len(pointers):
        # Partitions are renumbered without gaps; ``first`` is where each begins.
        first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        depth, sizes = depth[codes[first]], np.diff(np.append(first, len(codes)))
        weight = np.add.reduceat(weights[pointers], first)
        done = (weight >= least) & (depth == len(keys))
        found.append(pointers[first[done]])
        totals.append(weight[done])
        live = (weight >= least) & ~done
        pointers, depth, sizes = pointers[np.repeat(live, sizes)], depth[live], sizes[live]
        part = np.repeat(np.arange(len(sizes)), sizes)
        middle = pointers[np.cumsum(sizes) - sizes + sizes // 2]
        value, pivot = keys[depth[part], pointers], keys[depth, middle][part]
        codes = 3 * part + (value >= pivot) + (value > pivot)
        order = np.argsort(codes, kind="stable")
        pointers, codes = pointers[order], codes[order]
        depth = np.repeat(depth, 3) + np.tile([0, 1, 0], len(depth))
    return np.concatenate([*found, np.zeros(0, np.int64)]), np.concatenate([*totals, np.zeros(0, np.int64)])


def route_phrases(docs: DataFrame, max_words: int, groups: int) -> DataFrame:
    """The different phrases of every slice of texts, with one row per share of the hashes and length.

    ``groups`` is a power of two. The phrases of a share all belong to the group ``share % groups``. ``langs`` and ``runs`` tell how many
    phrases in a row have which language.
    """
    shares = np.uint64(max(_SHARES, groups))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            names = coded.dictionary
            # The hash must tell languages apart alike in every slice.
            marks = np.array([hash_text(x) for x in names.to_pylist()], np.int64)
            by_mark = np.argsort(marks)
            for start, stop, data, offsets in text_slices(batch.column(1), _SLICE):
                langs = coded.indices.to_numpy()[start:stop].astype(np.int64)
                for size, lang, keys, counts, begin, length, joined in _slice_phrases(data, offsets, marks[langs], max_words):
                    if not len(keys):
                        continue
                    share = (keys % shares).astype(np.int64)
                    order = np.lexsort((lang, share))
                    share, lang = share[order], lang[order]
                    phrases, ends = _take_ranges(joined, begin[order], length[order])
                    edge = np.flatnonzero(np.diff(share, prepend=-1))
                    run = np.flatnonzero((np.diff(share, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0))
                    rows = np.append(edge, len(order)).astype(np.int32)
                    cuts = np.concatenate([[0], ends])[rows].astype(np.int32)
                    run_cuts = pa.array(np.searchsorted(run, rows).astype(np.int32))
                    name = by_mark[np.searchsorted(marks, lang[run], sorter=by_mark)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(share[edge]), pa.array(np.full(len(edge), size, np.int32)),
                        pa.ListArray.from_arrays(run_cuts, names.take(pa.array(name))),
                        pa.ListArray.from_arrays(run_cuts, pa.array(np.diff(run, append=len(order)).astype(np.int32))),
                        pa.Array.from_buffers(pa.binary(), len(edge), [None, pa.py_buffer(cuts), pa.py_buffer(phrases)]),
                        pa.ListArray.from_arrays(pa.array(rows), pa.array(counts[order])),
                    ], names=["share", "size", "langs", "runs", "phrases", "counts"])

    return docs.mapInArrow(route, "share long, size int, langs array<string>, runs array<int>, phrases binary, counts array<long>")


def count_phrases(docs: DataFrame, max_words: int, min_count: int, groups: int) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases of up to ``max_words`` words with ``min_count`` occurrences."""
    ship_library(docs.sparkSession)

    def sort(table: pa.Table) -> pa.Table:
        langs, texts, totals = [], [], []
        for size in range(1, max_words + 1):
            part = table.filter(pa.compute.equal(table["size"], size)).combine_chunks()
            if not len(part):
                continue
            data = np.frombuffer(b"".join(part["phrases"].to_pylist()), np.uint8)
            starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
            coded = part["langs"].combine_chunks().flatten().dictionary_encode()
            lang = np.repeat(coded.indices.to_numpy(), part["runs"].combine_chunks().flatten().to_numpy())
            keys = np.vstack([lang.astype(np.uint64), RollingHash(data).ranges(starts, ends).reshape(-1, size).T])
            found, weights = frequent_partitions(keys, part["counts"].combine_chunks().flatten().to_numpy(), min_count)
            raw, begin, end = data.tobytes(), starts[::size][found], ends[size - 1::size][found]
            texts += [raw[a:b].decode() for a, b in zip(begin.tolist(), end.tolist())]
            langs += coded.dictionary.take(pa.array(lang[found])).to_pylist()
            totals += weights.tolist()
        return pa.table({"lang": pa.array(langs, pa.string()), "phrase": pa.array(texts, pa.string()), "count": pa.array(totals, pa.int64())})

    routed = route_phrases(docs, max_words, groups)
    return routed.groupBy((F.col("share") % groups).alias("group")).applyInArrow(sort, "lang string, phrase string, count long")


def hash_text(text: str) -> int:
    """A 63-bit hash of a name that is the same in every process."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(RollingHash(data).ranges(np.array([0]), np.array([len(data)]))[0] >> np.uint64(1))


def _part(words: F.Column, start: F.Column, size: F.Column) -> F.Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
    absorbed_percent: int = 50, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of every language by how much more often their words meet than their parts occur.

    Texts are lower-cased (A to Z). A phrase of 2 to ``max_words`` words that occurs ``min_count`` times is cut in two at
    each place; with ``a`` occurrences and parts that occur ``l`` and ``r`` times it scores 1000000 a a / (l r), rounded
    down, at its lowest-scoring cut. Phrases that lie within a longer one with ``absorbed_percent`` of their occurrences are left out.

    Returns ``lang``, ``rank`` (by score, count, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``. A
    null language counts as ``und``, a null text as empty. An empty table gives no rows; repeated rows count each.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D.,;:!?]+")).cast("long")
    sizes = stage(rows.groupBy("lang").agg(F.coalesce(F.sum(words), F.lit(0)).alias("n")), "language-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = 1 << (max(8 * partitions, total // _GROUP_WORDS) - 1).bit_length()
    counts = stage(count_phrases(rows, max_words, min_count, groups), "phrase-counts")

    split = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "k", F.col("count").alias("a"), _part(F.col("words"), F.lit(1), F.col("k")).alias("head"),
        _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l")), ["lang", "head"])
        .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r")), ["lang", "tail"])
    )
    # Products of counts pass 64 bits.
    wide = {c: F.col(c).cast("decimal(14,0)") for c in "alr"}
    scored = scored.select("lang", "phrase", "a", "k", "l", "r", (wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)")).alias("over"), (wide["l"] * wide["r"]).alias("under"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))

    inner = split.where("size > 2").withColumn("m", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)))
    longer = inner.groupBy("lang", _part(F.col("words"), F.col("at"), F.col("m")).alias("phrase")).agg(F.max("count").alias("within"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < absorbed_percent * F.col("a"), F.lit(True)))

    # The best of each share of a language come first, so that no task ranks a whole language.
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("place", F.row_number().over(share)).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
