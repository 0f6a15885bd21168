"""Search for license texts and notices in documents.

A template and a document are compared by their shingles of five words. A template of n shingles lies whole in one of
the overlapping windows of twice its size class, the power of two from n upwards. Each window has ``BANDS`` MinHash bands of
one value, and a band that agrees retrieves the template. A window that holds four fifths of a template has at least a
fifth of all shingles in common with it, so at least one of 64 bands agrees with a probability
above 0.999999. What is retrieved is then verified on the words themselves.

Words without a letter or digit are skipped, so that a header is also found between comment marks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import RollingHash, shingle_hashes, text_slices, word_bounds
from tidemark.session import ship_library

BANDS = 64
SHINGLE_WORDS = 5

_TELLING = np.array([x >= 128 or chr(x).isalnum() for x in range(256)])

_SEEDS = np.random.default_rng(9).integers(1, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def license_texts() -> dict[str, str]:
    """The full texts (``mit-text``) and standard headers (``apache-2.0-header``) of common licenses."""
    folder = files("tidemark.llm") / "license_texts"
    return {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in sorted(folder.iterdir(), key=lambda x: x.name)}


def _telling_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and place among all words of every word with a letter or digit, and for each text the number of either before it."""
    starts, ends, every = word_bounds(data, offsets)
    seen = np.concatenate([[0], np.cumsum(_TELLING[data])])
    place = np.flatnonzero(seen[ends] > seen[starts])
    return starts[place], ends[place], place, np.searchsorted(place, every), every


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[k: k + SHINGLE_WORDS]) for k in range(max(len(words) - SHINGLE_WORDS + 1, 1))}


def _size_class(shingles: int) -> int:
    return 1 << (shingles - 1).bit_length()


def _window_minima(values: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the rising powers of two, the smallest value of each window of ``2 * size``, every ``size`` values."""
    blocks, width = values, 1
    for size in sizes:
        blocks = np.minimum.reduceat(blocks, np.arange(0, len(blocks), size // width))
        width = size
        yield size, np.minimum(blocks, np.append(blocks[1:], blocks[-1]))


class TemplateIndex:
    """The bands of all templates by size class."""

    def __init__(self, templates: dict[str, str]):
        self.shingles, self.bands = {}, defaultdict(lambda: [defaultdict(list) for _ in range(BANDS)])
        for name, text in templates.items():
            data = np.frombuffer(text.encode(), np.uint8)
            starts, ends, _, before, _ = _telling_words(data, np.array([0, len(data)]))
            words = [data[a:b].tobytes().lower() for a, b in zip(starts, ends)]
            if len(words) < SHINGLE_WORDS:
                raise ValueError(f"template {name} has fewer than {SHINGLE_WORDS} words")
            self.shingles[name] = _shingles(words)
            hashes, _ = shingle_hashes(RollingHash(data, True).ranges(starts, ends), before, SHINGLE_WORDS)
            for band, seed in zip(self.bands[_size_class(len(hashes))], _SEEDS):
                band[int((hashes * seed).min())].append(name)
        self.variants = {a: {b for b in self.shingles if b != a and self._alike(a, b)} for a in self.shingles}

    def _alike(self, a: str, b: str) -> bool:
        """Whether two templates of similar length are mostly the same, such as the headers of two versions of a license."""
        a, b = self.shingles[a], self.shingles[b]
        return max(len(a), len(b)) < 2 * min(len(a), len(b)) and 2 * len(a & b) >= 0.7 * (len(a) + len(b))

    def retrieve(self, hashes: np.ndarray) -> set[tuple[str, int, int]]:
        """Templates and the range of shingles of the window that retrieved them."""
        found = set()
        if len(hashes):
            for at, seed in enumerate(_SEEDS):
                for size, minima in _window_minima(hashes * seed, sorted(self.bands)):
                    for value, names in self.bands[size][at].items():
                        for k in np.flatnonzero(minima == np.uint64(value)):
                            found.update((name, int(k) * size, (int(k) + 2) * size) for name in names)
        return found


def find_licenses(
    docs: DataFrame, templates: dict[str, str], least: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The templates that each document contains: ``id``, ``license``, ``containment`` and ``first_word``.

    A template is contained if a passage has at least the share ``least`` (0.8 or more) of its shingles. Words are separated by ASCII
    white space, and A to Z count as lower case. There is one row per document and template, for the best
    passage, the first among equals. A passage that holds more of another version of the template counts for that one only. Null and empty texts give no row. The templates are sent to every task.
    """
    if least < 0.8:
        raise ValueError("the bands are set for a containment of 0.8 or more")
    ship_library(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            rows = []
            for begin, _, data, offsets in text_slices(batch.column(1)):
                starts, ends, place, words, every = _telling_words(data, offsets)
                hashes, first = shingle_hashes(RollingHash(data, True).ranges(starts, ends), words, SHINGLE_WORDS)
                passages: dict[int, list[tuple[str, float, int, int]]] = defaultdict(list)
                for name, low, high in index.retrieve(hashes):
                    wanted, size = index.shingles[name], high - low
                    low, high = max(low - size, 0), min(high + size, len(hashes))
                    # A window may reach into the next texts; each is verified by itself.
                    for text in range(np.searchsorted(first, low, "right") - 1, np.searchsorted(first, high)):
                        if text + 1 >= len(first) or first[text] == first[text + 1]:
                            continue
                        a = int(words[text] + max(low - first[text], 0))
                        b = int(min(words[text] + high - first[text] + SHINGLE_WORDS, words[text + 1]))
                        own = [data[starts[k]: ends[k]].tobytes().lower() for k in range(a, b)]
                        at = [k for k in range(len(own)) if tuple(own[k: k + SHINGLE_WORDS]) in wanted]
                        share = len({tuple(own[k: k + SHINGLE_WORDS]) for k in at}) / len(wanted)
                        if share >= least:
                            passages[text].append((name, share, a + at[0], a + at[-1]))
                best: dict[tuple[int, str], tuple[float, int]] = {}
                for text, found in passages.items():
                    for name, share, a, b in found:
                        if not any(x in index.variants[name] and more > share and low <= b and a <= high for x, more, low, high in found):
                            here = (-share, int(place[a] - every[text]))
                            best[text, name] = min(here, best.get((text, name), here))
                rows += [(begin + text, name, -share, at) for (text, name), (share, at) in sorted(best.items())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.string()),
                 pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.int64())],
                names=["id", "license", "containment", "first_word"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, license string, containment double, first_word long")
