"""Removal of long passages that occur more than once in a corpus, byte for byte.

Every window of ``WINDOW`` bytes has an anchor, the ``_ANCHOR`` bytes in it with the smallest hash. Equal windows have equal
anchors at the same place, so windows need only be compared below the same anchor, and those whose anchor is unique are
done. The neighbouring windows of a text that share an anchor form a region. If all regions of an anchor are equal,
all their windows are repeated. The different regions of the other anchors are compared with a suffix array:

- regions are cut into phrases at places that depend on the bytes just before them alone;
- the suffix array of the phrases gives the longest run of phrases that each place has in common with another;
- a window is retrieved if its whole phrases are such a run, and confirmed by comparing the whole window.

Equal regions are merged before they are brought together.

An anchor with more than ``_BATCH_REGIONS`` different regions, as at the edges of a passage quoted in many surroundings, is
never brought together. Its windows are counted by hash: first the core that up to ``_BLOCK`` neighbouring
windows have in common, then, where a core occurs again, the windows themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.suffixes import suffix_array
from tidemark.llm.words import RollingHash, text_slices
from tidemark.session import ship_library

WINDOW = 200

_ANCHOR = 50
_CONTEXT = 8
_PHRASE = 16
_BATCH_REGIONS = 4000
_BLOCK = 16


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span:]) if width > span else values


def text_regions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first and last window start within the text, anchor hash and region hash of every region."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = RollingHash(data)
    short = hashes.windows(_ANCHOR)
    places = np.uint64((1 << int(len(data)).bit_length()) - 1)
    # The place in the low bits makes the first of equal anchors the smallest.
    anchors = _sliding_min((short & ~places) | np.arange(len(short), dtype=np.uint64), WINDOW - _ANCHOR + 1) & places
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(anchors)]
    inside = np.arange(len(anchors)) <= offsets[text + 1] - WINDOW
    begins = inside.copy()
    begins[1:] &= (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= begins[1:] | ~inside[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops)
    base = offsets[text[first]]
    region = hashes.ranges(first, last + WINDOW)
    return text[first], first - base, last - base, short[anchors[first]].view(np.int64), region.view(np.int64)


def _find_regions(docs: DataFrame) -> DataFrame:
    """The regions of every row of (``id``, ``text``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                text, start, end, anchor, region = text_regions(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(text)), pa.array(start), pa.array(end),
                     pa.array(anchor), pa.array(region)],
                    names=["id", "first", "last", "anchor", "region"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(find, f"id {kind}, first long, last long, anchor long, region long")


def repeated_windows(regions: list[bytes]) -> list[np.ndarray]:
    """For each region, whether each of its windows also starts anywhere else in the regions."""
    data = np.frombuffer(b"".join(regions), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in regions])])
    hashes = RollingHash(data)
    region = np.repeat(np.arange(len(regions)), np.diff(offsets))
    cuts = np.flatnonzero(hashes.windows(_CONTEXT) % np.uint64(_PHRASE) == 0) + _CONTEXT
    cuts = cuts[cuts < len(data)]
    cuts = cuts[cuts - _CONTEXT >= offsets[region[cuts]]]

    # One symbol for each phrase from a cut to the next of its region; 0 after the last cut.
    symbols = np.zeros(len(cuts), np.int64)
    whole = np.flatnonzero(region[cuts[:-1]] == region[cuts[1:]])
    symbols[whole] = np.unique(hashes.ranges(cuts[whole], cuts[whole + 1]), return_inverse=True)[1] + 1
    order = np.array(suffix_array(symbols.tolist()), np.int64)
    shared = np.zeros(len(cuts) + 1, np.int64)
    a, b, run = order[:-1], order[1:], 0
    while len(a):
        same = (a + run < len(cuts)) & (b + run < len(cuts))
        a, b = a[same], b[same]
        same = (symbols[a + run] == symbols[b + run]) & (symbols[a + run] != 0)
        a, b, run = a[same], b[same], run + 1
        shared[a] = np.maximum(shared[a], run)
        shared[b] = np.maximum(shared[b], run)

    starts = np.arange(max(len(data) - WINDOW + 1, 0))
    starts = starts[starts + WINDOW <= offsets[region[starts] + 1]]
    head = np.searchsorted(cuts, starts + _CONTEXT)
    tail = np.searchsorted(cuts, starts + WINDOW) - 1
    retrieved = starts[(tail <= head) | (head + shared[head] >= tail)]
    _, which, times = np.unique(hashes.ranges(retrieved, retrieved + WINDOW), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(data), bool)
    repeated[retrieved[times[which] > 1]] = True
    return [repeated[a: b - WINDOW + 1] for a, b in zip(offsets[:-1], offsets[1:])]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def _compare_regions(regions: DataFrame) -> DataFrame:
    """Repeated windows of different regions (``anchor``, ``region``, ``content``), as runs of starts within the region."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settle(rows: list[tuple]) -> pa.RecordBatch:
            out = [(key, int(a), int(b)) for (_, key, _), flags in zip(rows, repeated_windows([x[2] for x in rows]))
                   for a, b in zip(*_runs(flags))]
            return pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in out], pa.int64()) for k in range(3)], names=["region", "low", "high"])

        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) >= _BATCH_REGIONS and row[0] != held[-1][0]:
                    yield settle(held)
                    held = []
                held.append(row)
        if held:
            yield settle(held)

    return (
        regions.repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(compare, "region long, low long, high long")
    )


def _find_pieces(regions: DataFrame) -> DataFrame:
    """Cuts regions (``anchor``, ``region``, ``content``) into pieces of up to ``_BLOCK`` windows.

    Cuts lie at fixed distances from the anchor, so equal windows are at the same place of their pieces. ``low`` and ``high``
    are the piece's first and last window; ``core`` is the hash of the bytes that all windows of a full piece
    share, ``before`` and ``after`` the piece's bytes around them, and ``skip`` the windows missing at its start.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, keys = (batch.column(k).to_numpy() for k in range(2))
            for begin, end, data, offsets in text_slices(batch.column(2)):
                hashes, sizes = RollingHash(data), np.diff(offsets)
                short = hashes.windows(_ANCHOR).view(np.int64)
                hits = np.flatnonzero(short == np.repeat(anchors[begin:end], sizes)[: len(short)])
                anchor = hits[np.searchsorted(hits, offsets[:-1])]
                final = offsets[1:] - WINDOW
                nearest, furthest = (anchor - final) // _BLOCK, (anchor - offsets[:-1]) // _BLOCK
                times = furthest - nearest + 1
                row = np.repeat(np.arange(len(sizes)), times)
                block = nearest[row] + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                right = anchor[row] - block * _BLOCK
                left = right - _BLOCK + 1
                low, high = np.maximum(left, offsets[row]), np.minimum(right, final[row])
                core, raw = hashes.ranges(right, left + WINDOW).view(np.int64), data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[begin:end][row]), pa.array(low - offsets[row]), pa.array(high - offsets[row]), pa.array(core),
                     pa.array([raw[a:b] for a, b in zip(low.tolist(), right.tolist())], pa.binary()),
                     pa.array([raw[a:b] for a, b in zip((left + WINDOW).tolist(), (high + WINDOW).tolist())], pa.binary()),
                     pa.array((low - left).astype(np.int32))],
                    names=["region", "low", "high", "core", "before", "after", "skip"])

    return regions.mapInArrow(find, "region long, low long, high long, core long, before binary, after binary, skip int")


def _count_windows(regions: DataFrame) -> DataFrame:
    """The result of ``_compare_regions`` for any number of regions below one anchor, without bringing them together."""
    pieces = stage(_find_pieces(regions).withColumn("kind", F.xxhash64("core", "before", "after", "skip")), "pieces")
    again = pieces.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    kinds = stage(
        pieces.join(again, "core", "left_semi").groupBy("kind")
        .agg(F.count("*").alias("n"), *(F.any_value(c).alias(c) for c in pieces.columns if c != "kind")), "kinds")
    windows = kinds.withColumn("at", F.explode(F.sequence(F.lit(0), (F.col("high") - F.col("low")).cast("int")))).select(
        "region", "n", (F.col("low") + F.col("at")).alias("low"),
        F.xxhash64("core", F.expr("substring(before, at + 1)"), F.expr("substring(after, 1, skip + at)")).alias("window"))
    repeated = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    single = windows.where("n = 1").join(repeated, "window", "left_semi").select("region", "low", F.col("low").alias("high"))
    whole = pieces.join(kinds.where("n > 1").select("kind"), "kind", "left_semi").select("region", "low", "high")
    return whole.union(single)


def _cut_regions(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the regions in ``wanted`` (``id``, ``anchor``, ``region``, ``first``, ``last``, ``crowded``)."""
    grouped = wanted.groupBy("id").agg(F.collect_list(F.struct("anchor", "region", "first", "last", "crowded")).alias("regions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, regions in zip(batch.column(0), batch.column(1).to_pylist()):
                content = text.as_py()
                rows += [(r["anchor"], r["region"], content[r["first"]: r["last"] + WINDOW], r["crowded"]) for r in regions]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.int64()),
                 pa.array([x[2] for x in rows], pa.binary()), pa.array([x[3] for x in rows], pa.bool_())],
                names=["anchor", "region", "content", "crowded"])

    return (
        docs.join(grouped, "id").select(F.col("text").cast("binary").alias("text"), "regions")
        .mapInArrow(cut, "anchor long, region long, content binary, crowded boolean")
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every byte covered by a string of ``WINDOW`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes, and matches stay within a text. All copies go, also the first; overlaps count,
    and strings are judged on the input. Columns: ``id``; ``n_bytes``; ``spans``, the removed runs as
    ``start`` and ``end``; ``kept``, the remaining bytes; and ``digest``, their SHA-256 in lower-case hex. A null text is empty.
    Ids must be unique and not null for a text to be changed: rows with a null id are compared with nothing and kept whole.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    regions = _find_regions(rows.where("id is not null"))
    repeated = regions.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stage(regions.join(repeated, "anchor"), "regions")
    kinds = (
        shared.groupBy("anchor", "region").agg(F.count("*").alias("n"), F.min(F.struct("id", "first", "last")).alias("at"))
    )
    mixed = shared.groupBy("anchor").agg(F.min("region").alias("a"), F.max("region").alias("b")).where("a <> b").select("anchor")
    wanted = stage(kinds.join(mixed, "anchor").select("anchor", "region", "n", "at.*"), "different-regions")
    alone = wanted.groupBy("anchor").agg(F.min("n").alias("least"), F.count("*").alias("kinds")).where("least = 1")
    compared = wanted.join(alone.select("anchor", (F.col("kinds") > _BATCH_REGIONS).alias("crowded")), "anchor")
    # The texts are joined once for all anchors: they are far larger than the regions cut from them.
    contents = stage(_cut_regions(rows, compared), "region-contents")
    few, many = (contents.where(c).drop("crowded") for c in ("not crowded", "crowded"))
    found = _compare_regions(few)
    if not many.isEmpty():
        found = found.union(_count_windows(many))

    single = wanted.where("n = 1").select("region")
    partial = shared.join(found.join(single, "region"), "region").select(
        "id", (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + WINDOW).alias("end"))
    whole = shared.join(single, "region", "left_anti").select("id", F.col("first").alias("start"), (F.col("last") + WINDOW).alias("end"))
    covers = whole.union(partial).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("covers"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, sizes = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
                content, merged, parts, at = text.as_py(), [], [], 0
                for r in ranges or ():
                    if merged and r["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], r["end"])
                    else:
                        merged.append(dict(r))
                for r in merged:
                    parts.append(content[at: r["start"]])
                    at = r["end"]
                kept.append(b"".join([*parts, content[at:]]))
                spans.append(merged)
                sizes.append(len(content))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary()), pa.array([hashlib.sha256(x).hexdigest() for x in kept])],
                names=["id", "n_bytes", "spans", "kept", "digest"])

    kind = rows.schema["id"].dataType.simpleString()
    return (
        rows.join(covers, "id", "left").select("id", F.col("text").cast("binary").alias("text"), "covers")
        .mapInArrow(remove, f"id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, digest string")
    )
