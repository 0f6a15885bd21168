"""Packing of token sequences by minimum bin slack.

Each sequence is opened with the longest piece left. A subset-sum table over the lengths
still available, kept as the bits of one integer, then gives the fullest
combination that fits beside it, and those pieces are removed.

Only the number of pieces of each length matters for this, so the sequences are
planned on a histogram with at most one entry per length. A combination is repeated for as long as its
pieces last, which keeps the plan's size and time independent of the number of
documents. Spark then deals every piece its place in the plan by its rank
among the pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.tokens import TextEncoder
from tidemark.session import ship_library

_TEXTS = 1000


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, words_apart: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encodes every whole text, appends ``end_id``, and cuts only what exceeds ``capacity`` ids.

    Columns: ``doc_id``; ``piece`` from 0; ``start``, the document's ids before it; ``length``; and
    ``ids``, little-endian unsigned 32-bit integers. A null text is empty and gives the end id alone.
    """
    ship_library(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer, words_apart)
        for batch in (b.slice(k, _TEXTS) for b in batches for k in range(0, len(b), _TEXTS)):
            rows, pieces, starts, lengths, parts = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    rows.append(row)
                    pieces.append(k)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    parts.append(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fullest_combination(counts: dict[int, int], order: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` as far as possible, longer ones first among equals."""
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in order:
        if length > room:
            continue
        left, block = min(counts[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(block, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & within
            left -= take
            block *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths and how many sequences take each, for a number of pieces by length."""
    counts = {k: n for k, n in histogram.items() if n > 0}
    order = sorted(counts, reverse=True)
    plan = []
    while order:
        longest = order[0]
        counts[longest] -= 1
        used = fullest_combination(counts, order, capacity - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in used.items())
        for k, n in used.items():
            counts[k] -= times * n
        plan.append((times, used))
        order = [k for k in order if counts[k]]
    return plan


def _slots(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """The plan by length: length, rank of the first piece, first sequence, pieces per sequence, first offset."""
    rows, given, sequence = [], {}, 0
    for times, used in plan:
        offset = 0
        for length in sorted(used, reverse=True):
            rows.append((length, given.get(length, 0), sequence, used[length], offset))
            given[length] = given.get(length, 0) + times * used[length]
            offset += length * used[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the piece's place in it, to rows with a ``length`` of 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps. All columns are kept; columns named like an
    output are replaced. An empty table stays empty. A length outside the range or null is an error.
    """
    ship_library(pieces.sparkSession)
    # Written before they are numbered: a task that encodes texts would otherwise hold a second Python worker.
    rows = stage(
        pieces.select(F.col("length").cast("long").alias("length"), F.struct(*pieces.drop("sequence_id", "offset").columns).alias("row")), "pieces")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ranks = []
            for length in batch.column(0).to_pylist():
                if length is None or not 1 <= length <= capacity:
                    raise ValueError(f"a piece has length {length}; 1 to {capacity} are possible")
                ranks.append(seen[length])
                seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(batch), pa.int32()), pa.array(ranks, pa.int64())],
                names=["length", "row", "part", "rank"],
            )

    schema = rows.withColumns({"part": F.lit(0), "rank": F.lit(0).cast("long")}).schema
    numbered = stage(rows.mapInArrow(number, schema), "numbered-pieces")
    by_part = stage(numbered.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_sequences(histogram, capacity))
    shift = 1 << 40
    firsts = slots[:, 0] * shift + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
            slot = slots[np.searchsorted(firsts, length * shift + rank, side="right") - 1]
            turn = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(slot[:, 2] + turn // slot[:, 3]), pa.array(slot[:, 4] + turn % slot[:, 3] * length)],
                names=["row", "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = numbered.join(bases, ["part", "length"]).select("length", "row", (F.col("before") + F.col("rank")).alias("rank"))
    schema = rows.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")
