"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram's vector is the
product of its letters' vectors, each rotated by its place in the trigram. A text's
profile is the sum of its trigrams' vectors, a language's prototype the sum of
its labelled texts' profiles. A text gets the language whose prototype has the
highest cosine with the text's profile.

Letters are lower-cased and any run of other characters counts as one gap, which
has a vector too. ``a`` to ``z`` have their own vectors; other letters share 101
by code point, so profiles have the same size for every script.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_library

UNDETERMINED = "und"
DIMENSIONS = 1024

_SYMBOLS = 128
_PIECE = 1 << 20
_ROWS = 1000


@cache
def _symbol_table() -> np.ndarray:
    """The symbol of every code point; 0 for anything but a letter."""
    points = np.arange(0x110000)
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    table = np.where(letters, 27 + points % 101, 0).astype(np.int32)
    table[ord("a"): ord("z") + 1] = np.arange(1, 27)
    return table


@cache
def _letter_vectors() -> np.ndarray:
    signs = np.random.default_rng(11).integers(0, 2, (_SYMBOLS, DIMENSIONS))
    return (2 * signs - 1).astype(np.float32)


def _trigram_vectors(codes: np.ndarray) -> np.ndarray:
    letters = _letter_vectors()
    a, b, c = codes // _SYMBOLS**2, codes // _SYMBOLS % _SYMBOLS, codes % _SYMBOLS
    return np.roll(letters, 2, axis=1)[a] * np.roll(letters, 1, axis=1)[b] * letters[c]


def _pieces(texts: list[str | None], owners: Sequence[int]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (owner, text) of bounded length; a longer text comes in pieces, whose profiles add up."""
    rows, group, size = [], [], 0
    for owner, text in zip(owners, texts):
        for at in range(0, len(text or ""), _PIECE):
            rows.append(owner)
            group.append(f" {text[at: at + _PIECE].lower()} ")
            size += len(group[-1])
            if size >= _PIECE:
                yield rows, group
                rows, group, size = [], [], 0
    if group:
        yield rows, group


def profiles(texts: list[str | None], owners: Sequence[int], size: int) -> np.ndarray:
    """The summed trigram vectors of each owner's texts, for owners 0 to ``size`` - 1.

    A row is all zero where the owner's texts are null or have no letter.
    """
    out = np.zeros((size, DIMENSIONS), np.float32)
    table, place = _symbol_table(), np.zeros(_SYMBOLS**3, np.int32)
    for rows, group in _pieces(texts, owners):
        symbols = table[np.frombuffer("".join(group).encode("utf-32-le", "surrogatepass"), np.uint32)]
        text = np.repeat(np.arange(len(group), dtype=np.int32), [len(x) for x in group])
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0) | (text[1:] != text[:-1])
        symbols, text = symbols[keep], text[keep]
        whole = text[2:] == text[:-2]
        codes = ((symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:])[whole]
        seen = np.zeros(_SYMBOLS**3, bool)
        seen[codes] = True
        found = np.flatnonzero(seen)
        if not len(found):
            continue
        place[found] = np.arange(len(found), dtype=np.int32)
        present, local = np.unique(rows, return_inverse=True)
        cells = np.bincount(local[text[:-2][whole]] * len(found) + place[codes], minlength=len(present) * len(found))
        out[present] += cells.reshape(len(present), len(found)).astype(np.float32) @ _trigram_vectors(found)
    return out


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size, each of which needs a profile per row."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            yield batch.slice(start, _ROWS)


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[float]]:
    """The prototype of every language in ``labelled``, from all its rows.

    Rows whose language is null are not used. What reaches Spark's driver is one
    vector per language. An empty table gives no prototypes.
    """
    ship_library(labelled.sparkSession)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in _short(batches):
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            names = sorted(set(langs))
            number = {x: k for k, x in enumerate(names)}
            for lang, own in zip(names, profiles(texts, [number[x] for x in langs], len(names))):
                sums[lang] = sums.get(lang, 0) + own.astype(np.float64)
        if sums:
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(list(sums), pa.string()),
                "profile": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64())),
            })

    parts = (
        labelled.where(F.col(lang_col).isNotNull())
        .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
        .mapInArrow(bundle, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile").alias("place", "value"))
        .groupBy("lang", "place").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("cells"))
    )
    return {r.lang: [c.value for c in r.cells] for r in parts.collect()}


def identify_language(
    docs: DataFrame, prototypes: dict[str, list[float]], text_col: str = "text",
    lang_out: str = "lang_pred", score_out: str = "score",
) -> DataFrame:
    """Adds the likeliest language of each text and its cosine, cut off at 0.

    The language is ``und`` with score 0 where the text is null or has no letter,
    or where there are no prototypes. Ties go to the first language by name. All
    columns of ``docs`` are kept; a column named like an output is replaced.
    """
    ship_library(docs.sparkSession)
    names = sorted(prototypes)
    matrix = np.array([prototypes[x] for x in names], np.float64).reshape(len(names), DIMENSIONS)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix = (matrix / np.where(norms == 0, 1, norms)).astype(np.float32)
    rest = docs.drop(lang_out, score_out)
    at = rest.columns.index(text_col)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _short(batches):
            rows = profiles(batch.column(at).to_pylist(), range(len(batch)), len(batch))
            size = np.linalg.norm(rows, axis=1)
            known = (size > 0) & bool(names)
            cosines = rows @ matrix.T / np.where(size == 0, 1, size)[:, None] if names else np.zeros((len(rows), 1))
            best = cosines.argmax(axis=1)
            score = np.clip(cosines[np.arange(len(rows)), best].astype(np.float64), 0, 1)
            lang = [names[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(np.where(known, score, 0.0))],
                names=[*batch.schema.names, lang_out, score_out],
            )

    schema = rest.withColumns({lang_out: F.lit(""), score_out: F.lit(0.0)}).schema
    return rest.mapInArrow(compare, schema)
