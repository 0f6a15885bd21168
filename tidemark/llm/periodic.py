"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal) that is at least ``min_words`` and
three periods long and cannot be extended. It lies on the diagonal of lag ``q`` in the matrix that matches a text with itself.

Words are read in order. The words that start at each place are looked up among earlier places of the text, and an earlier
occurrence adds one to the match length of its lag. A lag whose match ends is a run if it has become long enough. Only lags
that match are held.

To hold few of them, a lag is looked up by as many following words as it is long, in widths that double: within a run, the
nearest earlier occurrence of at least ``q`` words is exactly ``q`` places back, so one occurrence per place and width is
enough. The time for a text of n words grows with n log n, also where it consists of a single word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix, text_slices, word_hashes
from tidemark.session import ship_library

PERIODS = 3

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _nearest_earlier(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ascending places: the distance to the nearest earlier place with the same key (0: none), and whether the key recurs at all."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    lags = np.zeros(len(keys), np.int64)
    lags[order[1:][same]] = (places[order[1:]] - places[order[:-1]])[same]
    recurs = lags > 0
    recurs[order[:-1][same]] = True
    return lags, recurs


def _matches(words: np.ndarray, first: np.ndarray, min_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per width: the places whose words occurred earlier in the same text, and the lags, which are between half the width and the width."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    width, least = min_words // PERIODS, 1
    hashes = mix(words + text.astype(np.uint64) * _FACTOR)
    for k in range(1, width):
        hashes[:-k or None] = mix(hashes[:-k or None] * _FACTOR + words[k:])
    places = np.flatnonzero(room >= width)
    while len(places):
        lags, recurs = _nearest_earlier(hashes[places], places)
        found = (lags >= least) & (lags <= width)
        yield width, places[found], lags[found]
        places = places[recurs]
        places = places[room[places] >= 2 * width]
        hashes[:-width] = mix(hashes[:-width] * _FACTOR + hashes[width:])
        least, width = width + 1, 2 * width


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = 24) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in texts given by word hashes and the number of words before each text."""
    runs = []
    for width, places, lags in _matches(words, first, min_words):
        lag = start = end = 0
        for place, earlier in zip(places.tolist() + [-1], lags.tolist() + [0]):
            if place == end and earlier == lag:
                end += 1
                continue
            length = lag + end - start + width - 1
            if lag and length >= max(min_words, PERIODS * lag):
                runs.append((start - lag, length, lag))
            lag, start, end = earlier, place, place + 1
    return sorted((start, length, lag) for start, length, lag in runs)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 24) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Returns ``id``, ``n_words``, ``runs`` (structs of ``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``, the words that are left joined by single spaces. A null text counts as empty and
    has no runs. Other columns are not looked at; equal ids are kept apart. ``min_words`` is at least 3.
    """
    if min_words < PERIODS:
        raise ValueError(f"min_words must be at least {PERIODS}")
    ship_library(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(1)):
                words, first = word_hashes(data, offsets, fold_case=False)
                found: list[list[dict]] = [[] for _ in range(stop - start)]
                kept = np.ones(len(words), bool)
                for at, length, period in find_runs(words, first, min_words):
                    text = int(np.searchsorted(first, at, side="right")) - 1
                    found[text].append({"start": at - int(first[text]), "length": length, "period": period})
                    kept[at + period: at + length] = False
                raw = data.tobytes()
                texts = [
                    b" ".join(compress(raw[a:b].split(), kept[i:j]) if runs else raw[a:b].split())
                    for a, b, i, j, runs in zip(offsets[:-1], offsets[1:], first[:-1], first[1:], found)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array(np.diff(first)), pa.array(found, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["id", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
