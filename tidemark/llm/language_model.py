"""Log probabilities of texts under a hierarchical Pitman-Yor language model.

Every preceding word is a restaurant whose dishes are the words that follow it. A customer is an occurrence of a word; the
first at each table sends a customer to the parent restaurant, which all contexts share and which serves every word. So a
word that follows many different words is likely after new ones too. Contexts are numbered by a 16-bit hash: rare ones share a restaurant,
and what has to be known about all contexts has a fixed size.

The texts' word pairs are routed to groups by word, so that each group holds all customers of its words. Words that make
up a large share of the corpus are split by context. A sweep of the Gibbs sampler runs in all groups at once: given
the number of tables in every context, the customers of each word are seated anew in all contexts and then in the
parent. The last sweep draws several seatings and averages the probabilities that they predict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.llm.words import mix, text_slices, word_hashes
from tidemark.session import ship_library

CONTEXTS = 1 << 16

_SLICE = 1 << 20
_ROUTED_SLICE = 1 << 21
_SHARE = 2000
_GROUPS = 512
_LEAST_GROUP_WORDS = 50_000
_GROUP_WORDS = 500_000
_FILE_GROUPS = 4
_END = np.uint64(0x5D1F_92C3_77A4_0B6D)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SINGLY = 16
_SUMS = np.dtype([("text", np.uint32), ("n_known", np.uint32), ("base", np.float32), ("score", np.float32)])


@dataclass
class Seating:
    """What every group must know about the others. ``split`` words are spread over groups, so their totals are kept here."""

    split: np.ndarray
    split_counts: np.ndarray
    split_customers: np.ndarray
    context_customers: np.ndarray
    context_tables: np.ndarray
    tokens: float = 0
    types: float = 0
    customers: float = 0
    tables: float = 0
    discount: float = 0.5
    strength: float = 1.0


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token, its context and its text. Each text ends with an end token, which is also the context of the next one's start."""
    words, first = word_hashes(data, offsets, fold_case=True)
    tokens = np.insert(words, first[1:], _END)
    before = np.concatenate([[_END], tokens[:-1]])
    return tokens, (before >> np.uint64(48)).astype(np.uint16), np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)


def _pack(values: np.ndarray) -> bytes:
    """First bytes of all values, then the second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type | np.dtype) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _seat(rng: np.random.Generator, customers: np.ndarray, mass: np.ndarray, discount: float) -> np.ndarray:
    """Number of tables that the customers of each dish take, if a new table has ``mass`` against one less a discount per table.

    The first customers are seated one by one, later ones in groups as large as all before them.
    """
    tables = (customers > 0).astype(np.float64)
    live, seated = np.flatnonzero(customers > 1), 1
    while len(live):
        step = 1 if seated < _SINGLY else seated
        more = np.minimum(customers[live] - seated, step).astype(np.int64)
        others = seated + (more - 1) / 2 - discount * tables[live]
        tables[live] += rng.binomial(more, mass[live] / (mass[live] + others))
        seated += step
        live = live[customers[live] > seated]
    return tables


class _Group:
    """The word pairs of one group and the sampler over them."""

    def __init__(self, row: dict, state: Seating):
        self.words, self.word = _unpack(row["words"], np.uint64), _unpack(row["pair_word"], np.uint32)
        self.context, self.count = _unpack(row["pair_context"], np.uint16), _unpack(row["pair_count"], np.uint32)
        place = np.searchsorted(state.split, self.words)
        self.is_split = np.isin(self.words, state.split)
        self.place, self.state = place[self.is_split], state
        self.rng = np.random.default_rng([row["group"], int(state.customers)])

    def per_word(self, values: np.ndarray, totals: np.ndarray | None) -> np.ndarray:
        found = np.bincount(self.word, values, minlength=len(self.words))
        if totals is not None:
            found[self.is_split] = totals[self.place]
        return found

    def seatings(self, rounds: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per round: tables of every pair, tables of every word in the parent, and the parent's probability of every word."""
        s = self.state
        new = (s.strength + s.discount * s.tables) / (s.types + 1)
        pairs = (self.count > 0).astype(np.float64)
        for _ in range(rounds):
            customers = self.per_word(pairs, s.split_customers)
            tables = _seat(self.rng, customers, np.full(len(customers), new), s.discount)
            parent = (customers - s.discount * tables + new) / (s.strength + s.customers)
            mass = (s.strength + s.discount * s.context_tables[self.context]) * parent[self.word]
            pairs = _seat(self.rng, self.count, mass, s.discount)
            yield pairs, tables, parent


def _split_words(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Words that may make up 1 / 1000 of all tokens, at most 2000, and the number of tokens.

    Such a word reaches half that share in slices that hold half of its occurrences or more.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(1), _SLICE):
                tokens = _tokens(data, offsets)[0]
                words, counts = np.unique(tokens, return_counts=True)
                often = counts * _SHARE >= len(tokens)
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array(np.append(words[often].view(np.int64), 0)), "n": pa.array(np.append(counts[often], len(tokens)))})

    found = stage(docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "frequent-words")
    total = found.where("word = 0").first()
    if total is None:
        return np.zeros(0, np.uint64), 0
    words = [r.word for r in found.where((F.col("word") != 0) & (F.col("n") * _SHARE >= total.n)).collect()]
    return np.sort(np.array(words, np.int64).view(np.uint64)), total.n


def _grouped_pairs(docs: DataFrame, split: np.ndarray, groups: int) -> DataFrame:
    """One row per group: its words, its word pairs with their counts in the texts to learn from, and every text's pairs."""
    def schema(id_type: pa.DataType, columns: list[str], slices: bool) -> pa.Schema:
        part = pa.struct([("slice", pa.int64()), ("n", pa.int64()), ("ids", pa.list_(id_type)), ("sizes", pa.binary())])
        return pa.schema([("group", pa.int64()), *[(c, pa.binary()) for c in columns], ("slices", pa.list_(part)) if slices else ("slice", part)])

    routed = ["words", "new_word", "context", "count", "text", "learn"]
    gathered = ["words", "pair_word", "pair_context", "pair_count", "pair", "count", "text"]
    id_type = docs.schema["id"].dataType.simpleString()
    part_type = f"struct<slice: long, n: long, ids: array<{id_type}>, sizes: binary>"

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(1), _ROUTED_SLICE):
                tokens, contexts, text = _tokens(data, offsets)
                sizes = np.bincount(text)
                words, word = np.unique(tokens, return_inverse=True)
                # Sorted by word, context and text, which compresses well.
                found, counts = np.unique((word * CONTEXTS + contexts) * len(sizes) + text, return_counts=True)
                pair, text = np.divmod(found, len(sizes))
                tokens, contexts = words[pair // CONTEXTS], (pair % CONTEXTS).astype(np.uint16)
                group = np.where(np.isin(words, split)[pair // CONTEXTS], mix(tokens * _FACTOR + contexts), tokens) % np.uint64(groups)
                order = np.argsort(group, kind="stable")
                tokens, contexts, text, group, counts = (x[order] for x in (tokens, contexts, text.astype(np.uint32), group, counts.astype(np.uint32)))
                learn = batch.column(2)[start:stop].to_numpy(zero_copy_only=False).astype(bool)[text]
                edges = np.flatnonzero(np.diff(group.astype(np.int64), prepend=-1))
                rows, name = [], name + 1
                for k, (a, b) in enumerate(zip(edges, np.append(edges[1:], len(text)))):
                    new_word = np.diff(tokens[a:b], prepend=~tokens[a]) != 0
                    # The ids and sizes of the texts go with one of the groups only.
                    first = k == name % len(edges)
                    rows.append({
                        "group": int(group[a]), "words": tokens[a:b][new_word].tobytes(), "new_word": np.packbits(new_word).tobytes(),
                        "context": _pack(contexts[a:b]), "count": _pack(counts[a:b]), "text": _pack(text[a:b]), "learn": np.packbits(learn[a:b]).tobytes(),
                        "slice": {
                            "slice": name, "n": int(b - a), "ids": batch.column(0)[start:stop].to_pylist() if first else None,
                            "sizes": _pack(sizes.astype(np.uint32)) if first else None},
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=schema(batch.schema.field(0).type, routed, slices=False))

    def gather(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        new_word, learn = ([np.unpackbits(np.frombuffer(r[c], np.uint8), count=r["slice"]["n"]) for r in rows] for c in ("new_word", "learn"))
        tokens = np.concatenate([np.frombuffer(r["words"], np.uint64)[np.cumsum(new, dtype=np.int64) - 1] for r, new in zip(rows, new_word)])
        contexts = np.concatenate([_unpack(r["context"], np.uint16) for r in rows])
        counts, text = (np.concatenate([_unpack(r[c], np.uint32) for r in rows]) for c in ("count", "text"))
        words, word = np.unique(tokens, return_inverse=True)
        found, pair = np.unique(word * CONTEXTS + contexts, return_inverse=True)
        learned = np.bincount(pair, counts * np.concatenate(learn), minlength=len(found))
        order = np.lexsort((text, np.repeat(np.arange(len(rows)), [r["slice"]["n"] for r in rows])))
        ids = table.schema.field("slice").type.field("ids").type.value_type
        return pa.Table.from_pylist([{
            "group": rows[0]["group"], "words": _pack(words), "pair_word": _pack((found // CONTEXTS).astype(np.uint32)),
            "pair_context": _pack((found % CONTEXTS).astype(np.uint16)), "pair_count": _pack(learned.astype(np.uint32)),
            "pair": _pack(pair[order].astype(np.uint32)), "count": _pack(counts[order]), "text": _pack(text[order]),
            "slices": [r["slice"] for r in rows],
        }], schema=schema(ids, gathered, slices=True))

    binary = ", ".join(f"{c} binary" for c in routed)
    pairs = docs.mapInArrow(route, f"group long, {binary}, slice {part_type}")
    binary = ", ".join(f"{c} binary" for c in gathered)
    return pairs.groupBy("group").applyInArrow(gather, f"group long, {binary}, slices array<{part_type}>")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The groups of a batch, of which only one at a time is copied: each takes some megabytes."""
    for k in range(len(batch)):
        yield batch.slice(k, 1).to_pylist()[0]


def _sweep(pairs: DataFrame, state: Seating, rounds: int) -> Seating:
    """The seating after ``rounds`` in every group; with 0 rounds, that with one table per dish of a context."""
    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = {"context_customers": np.zeros(CONTEXTS), "context_tables": np.zeros(CONTEXTS)}
        split = {"split_counts": np.zeros(len(state.split)), "split_customers": np.zeros(len(state.split))}
        single = dict.fromkeys(("tokens", "types", "customers", "tables", "once", "twice"), 0.0)
        for batch in batches:
            for row in _rows(batch):
                group = _Group(row, state)
                count = group.count.astype(np.float64)
                tables, parent_tables = (count > 0) * 1.0, None
                for tables, parent_tables, _ in group.seatings(rounds):
                    pass
                counts, customers = group.per_word(count, None), group.per_word(tables, None)
                own = ~group.is_split
                context["context_customers"] += np.bincount(group.context, count, minlength=CONTEXTS)
                context["context_tables"] += np.bincount(group.context, tables, minlength=CONTEXTS)
                np.add.at(split["split_counts"], group.place, counts[group.is_split])
                np.add.at(split["split_customers"], group.place, customers[group.is_split])
                single["tokens"] += count.sum()
                single["types"] += (counts[own] > 0).sum()
                single["customers"] += customers.sum()
                single["tables"] += (counts[own] > 0).sum() if parent_tables is None else parent_tables[own].sum()
                single["once"] += (count == 1).sum()
                single["twice"] += (count == 2).sum()
        for name, values in (context | split | {k: np.array([v]) for k, v in single.items()}).items():
            at = np.flatnonzero(values)
            yield pa.RecordBatch.from_pydict({"name": pa.array([name] * len(at), pa.string()), "place": pa.array(at), "value": pa.array(values[at])})

    sums = pairs.mapInArrow(seat, "name string, place long, value double").groupBy("name", "place").agg(F.sum("value").alias("value")).toPandas()

    def total(name: str, size: int) -> np.ndarray:
        part, out = sums[sums["name"] == name], np.zeros(size)
        out[part["place"].to_numpy()] = part["value"].to_numpy()
        return out

    one = {k: float(total(k, 1)[0]) for k in ("tokens", "types", "customers", "tables", "once", "twice")}
    counts = total("split_counts", len(state.split))
    seen = float((counts > 0).sum())
    return Seating(
        state.split, counts, total("split_customers", len(state.split)), total("context_customers", CONTEXTS), total("context_tables", CONTEXTS),
        one["tokens"], one["types"] + seen, one["customers"], one["tables"] + seen,
        min(max(one["once"] / max(one["once"] + 2 * one["twice"], 1), 0.1), 0.95), state.strength,
    )


def _scores(pairs: DataFrame, state: Seating, burn_in: int, samples: int, id_type: str) -> DataFrame:
    """Sums over every text's tokens. A group sends sums only for the texts that have its words."""
    strength, discount = state.strength, state.discount

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                group = _Group(row, state)
                chance, guests = np.zeros(len(group.count)), strength + state.context_customers[group.context]
                passed_on = (strength + discount * state.context_tables[group.context]) / guests
                for k, (tables, _, parent) in enumerate(group.seatings(burn_in + samples)):
                    if k >= burn_in:
                        chance += (group.count - discount * tables) / guests + passed_on * parent[group.word]
                known = group.per_word(group.count, state.split_counts)[group.word]
                pair, count, text = (_unpack(row[c], np.uint32) for c in ("pair", "count", "text"))
                parts = row["slices"]
                starts = np.cumsum([0, *(s["n"] for s in parts)])
                new = np.diff(text.astype(np.int64), prepend=-1) != 0
                new[starts[:-1]] = True
                first = np.flatnonzero(new)
                sums = np.empty(len(first), _SUMS)
                sums["text"] = text[first]
                sums["n_known"] = np.add.reduceat(count * (known > 0)[pair], first)
                sums["base"] = np.add.reduceat(count * np.log10(known + 0.5)[pair], first)
                sums["score"] = np.add.reduceat(count * np.log10(chance / samples)[pair], first)
                ends = np.searchsorted(first, starts)
                part_type = batch.schema.field("slices").type.value_type
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([s["slice"] for s in parts]), "ids": pa.array([s["ids"] for s in parts], part_type.field("ids").type),
                    "sizes": pa.array([s["sizes"] for s in parts], pa.binary()),
                    "sums": pa.array([_pack(sums[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                })

    def add(table: pa.Table) -> pa.Table:
        sizes = _unpack(table["sizes"].drop_null()[0].as_py(), np.uint32)
        totals = {c: np.zeros(len(sizes)) for c in ("n_known", "base", "score")}
        for part in table["sums"]:
            sums = _unpack(part.as_py(), _SUMS)
            for column, total in totals.items():
                total[sums["text"]] += sums[column]
        return pa.table({
            "id": table["ids"].drop_null().combine_chunks().flatten(), "n_tokens": sizes.astype(np.int64),
            "n_known": totals["n_known"].astype(np.int64), "base": totals["base"], "score": totals["score"]})

    parts = pairs.mapInArrow(score, f"slice long, ids array<{id_type}>, sizes binary, sums binary")
    return parts.groupBy("slice").applyInArrow(add, f"id {id_type}, n_tokens long, n_known long, base double, score double")


def _group_count(tokens: int) -> int:
    """Number of groups: the same for most tables, as a text's sums come from more groups the more there are."""
    return max(min(tokens // _LEAST_GROUP_WORDS, _GROUPS), tokens // _GROUP_WORDS, 1)


def score_texts(
    docs: DataFrame, learn: F.Column, id_col: str = "doc_id", text_col: str = "text", sweeps: int = 2, samples: int = 4,
) -> DataFrame:
    """Scores every text with a model learned from those for which ``learn`` is true.

    Tokens are the words, with A to Z lower-cased, and one end per text. Returns ``id``, ``n_tokens``, ``n_known`` (tokens that
    the learned texts have), ``train_tokens`` (all learned tokens), ``base_score`` and ``score``, the sums of the tokens' log10 probabilities under their
    smoothed frequencies and under the model. A null text counts as empty, a null ``learn`` as false. Each of several rows with one id is scored.
    An empty table gives no rows. Reruns over equally partitioned rows give equal scores.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    split, total = _split_words(rows)
    pairs = stage(_grouped_pairs(rows, split, _group_count(total)), "word-pairs", _FILE_GROUPS)
    none = np.zeros(len(split))
    learned = pairs.select("group", "words", "pair_word", "pair_context", "pair_count")
    state = _sweep(learned, Seating(split, none, none, np.zeros(CONTEXTS), np.zeros(CONTEXTS)), rounds=0)
    for _ in range(sweeps):
        state = _sweep(learned, state, rounds=2)
    scored = _scores(pairs, state, burn_in=2, samples=samples, id_type=rows.schema["id"].dataType.simpleString())
    share = float(np.log10(state.tokens + 0.5 * (state.types + 1)))
    return scored.select(
        "id", "n_tokens", "n_known", F.lit(int(state.tokens)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(share)).alias("base_score"), "score")
