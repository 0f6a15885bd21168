"""Near-duplicate groups by an inverted join on MinHash coordinates.

A document is the set of its word shingles. Its signature has ``COORDINATES`` values, and two
documents agree in each with a probability equal to their similarity. Documents with
equal sets are one node from the start.

Nodes are posted under their coordinate values. A pair above the match threshold shares at
least ``MATCHES`` of them, so values that only one node has are skipped, a node left with fewer is out, and
it is enough to post a node under its rarest values, all but ``MATCHES`` - 1 of them. Common values, such
as those of a passage that many documents quote, are thus skipped as well.

A list of nodes under one value is not expanded into pairs. Its hub, the node with the most common values, is compared with
the others: first by counting the coordinates in which they agree, then on the full shingle
sets of the texts. For most lists this leaves one group, and they are finished. Families of edited copies can leave
nodes that are too far from the hub but close to each other. In such lists, the coordinates in which the other nodes
agree are counted by a matrix product, in blocks of bounded size. Nodes that matches connect form a family, whose
shingle sets are compared exactly in the same way. Of the links in a block, only as many are returned as connect it.

With similarity 0.8, a pair agrees in fewer than 26 of 48 coordinates once in about 50,000 cases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.staging import stage
from tidemark.llm.words import mix, shingle_hashes, text_slices, word_hashes
from tidemark.session import ship_library

COORDINATES = 48
MATCHES = 26

_SEEDS = np.random.default_rng(5).integers(1, 2**63, (COORDINATES, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 2048
_COLUMNS = 4096

# Tells from the sizes of an intersection and of both sets whether they count as alike.
Alike = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, A to Z lower-cased."""
    for _, _, data, offsets in text_slices(texts):
        hashes, first = shingle_hashes(*word_hashes(data, offsets, fold_case=True), width)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(hashes[a:b])


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each set; sets must not be empty."""
    joined = np.concatenate(sets)
    first = np.concatenate([[0], np.cumsum([len(x) for x in sets])[:-1]])
    return np.stack([mix(np.minimum.reduceat((joined ^ a) * b, first) ^ b) for a, b in _SEEDS], axis=1)


def shingle_signatures(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Per document: ``id``, ``n_shingles``, two hashes of the whole set, and the signature, null for an empty set."""
    ship_library(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = batch.slice(at, 512)
                sets = list(_shingle_sets(rows.column(1), width))
                sizes = np.array([len(x) for x in sets])
                full = [x for x in sets if len(x)]
                signs = iter(_signatures(full).view(np.int64).tolist() if full else [])
                keys = [np.array([mix(x ^ a).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64) for a in _SEEDS[:2, 0]]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes, pa.int64()), pa.array(keys[0]), pa.array(keys[1]),
                     pa.array([next(signs) if n else None for n in sizes], pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "key_a", "key_b", "signature"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {kind}, n_shingles long, key_a long, key_b long, signature array<long>")


def _post(nodes: DataFrame) -> DataFrame:
    """Each node's shared values, rarest first, for nodes that have enough of them to match another."""
    values = nodes.select("node", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    return (
        values.join(shared, "value").groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("n", "value")))["value"].alias("values"), F.sum("n").alias("weight"))
        .where(F.size("values") >= MATCHES)
    )


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_shingle_sets(batch.column(2), width), _shingle_sets(batch.column(3), width)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both) and both > 0)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return (
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(confirm, f"a {kind}, b {kind}")
    )


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every left with every right set."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.searchsorted(shared, values)
        found = np.flatnonzero(at < len(shared))
        found = found[shared[at[found]] == values[found]]
        found = found[np.argsort(at[found])]
        sides.append((len(sets), rows[found], at[found]))
    out = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(shared), _COLUMNS):
        cells = []
        for height, rows, at in sides:
            a, b = np.searchsorted(at, [first, first + _COLUMNS])
            cells.append(np.zeros((height, min(_COLUMNS, len(shared) - first)), np.float32))
            cells[-1][rows[a:b], at[a:b] - first] = 1
        out += cells[0] @ cells[1].T
    return out


def connect_block(nodes: list, sets: list[np.ndarray], left: np.ndarray, alike: Alike) -> list[tuple]:
    """Links that connect what alike pairs between the left nodes and the others, or all if none is other, connect."""
    rows, others = np.flatnonzero(left), np.flatnonzero(~left)
    columns = others if len(others) else rows
    if not len(rows):
        return []
    sizes = np.array([len(x) for x in sets])
    similar = alike(_common([sets[k] for k in rows], [sets[k] for k in columns]), sizes[rows][:, None], sizes[columns])
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        least[rows] = np.minimum(least[rows], np.where(similar, least[columns], len(nodes)).min(axis=1))
        least[columns] = np.minimum(least[columns], np.where(similar, least[rows][:, None], len(nodes)).min(axis=0))
        if (least == before).all():
            return [(nodes[k], nodes[m]) for k, m in enumerate(least) if k != m]


def _connect_groups(members: DataFrame, contents: DataFrame, sets_of: Callable[[pa.Array], list[np.ndarray]], alike: Alike) -> DataFrame:
    """Links among the nodes of each ``group``, from comparing their sets in blocks of about ``_BLOCK`` nodes.

    ``contents`` has a ``content`` for each node, of which ``sets_of`` makes its set.
    """
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.join(blocks, "group").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own")
        .join(contents, "node").select("group", "i", "j", "own", "node", "content")
    )
    kind = members.schema["node"].dataType.simpleString()

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        left = block["own"].to_numpy() == block["i"].to_numpy()
        links = connect_block(block["node"].to_pylist(), sets_of(block["content"].combine_chunks()), left, alike)
        kept = block["node"].type
        return pa.table({"a": pa.array([a for a, _ in links], kept), "b": pa.array([b for _, b in links], kept)})

    return dealt.groupBy("group", "i", "j").applyInArrow(compare, f"a {kind}, b {kind}")


def _value_sets(values: pa.Array) -> list[np.ndarray]:
    flat = values.flatten().to_numpy()
    return [np.unique(x) for x in np.split(flat, np.cumsum(values.value_lengths().to_numpy())[:-1])]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """The near-duplicate group of every document: ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose shingle sets have at least ``similarity`` (whole percent, 0.8 or more) of their union in common are linked, and
    ``component_id`` is the smallest id that links reach. ``kept`` marks the document with that id. A text with
    fewer than ``shingle_words`` words is one shingle. Null texts and texts without words are linked with
    nothing, nor are rows with a null id; they are kept, the latter without a component. Rows
    with equal ids count as one document. An empty table stays empty.
    """
    if similarity < 0.8:
        raise ValueError("the match threshold is set for similarities of 0.8 or more")
    percent = round(100 * similarity)
    signed = stage(shingle_signatures(docs, shingle_words, id_col, text_col), "signatures")
    nodes = stage(
        signed.where("n_shingles > 0 and id is not null").groupBy("key_a", "key_b")
        .agg(F.min("id").alias("node"), F.max("signature").alias("signature")),
        "nodes",
    )
    posted = stage(_post(nodes), "postings")
    texts = stage(
        docs.select(F.col(id_col).alias("node"), F.col(text_col).cast("string").alias("text"))
        .join(posted.select("node"), "node").groupBy("node").agg(F.max("text").alias("text")),
        "suspect-texts",
    )
    prefix = F.slice("values", 1, F.size("values") - (MATCHES - 1))
    lists = posted.select("node", "weight", F.explode(prefix).alias("value"))
    hubs = lists.groupBy("value").agg(F.max_by("node", F.struct("weight", "node")).alias("hub"))
    met = stage(lists.join(hubs, "value").select("value", "hub", "node"), "lists")
    values = posted.select("node", "values")
    agreeing = (
        met.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
        .join(values.toDF("a", "values_a"), "a").join(values.toDF("b", "values_b"), "b")
        .where(F.size(F.array_intersect("values_a", "values_b")) >= MATCHES).select("a", "b")
    )
    links = stage(_similar(stage(agreeing, "pairs"), texts, shingle_words, percent), "similar")

    # Hubs have been compared with all of their lists; what is left are pairs of other nodes in different groups.
    grouped = (
        met.where("node <> hub").join(connected_components(links), "node", "left")
        .select("value", "node", F.coalesce("component", "node").alias("component"))
    )
    open_lists = grouped.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    left_over = stage(grouped.join(open_lists, "value").select(F.col("value").alias("group"), "node"), "open-lists")
    matching = _connect_groups(
        left_over, posted.select("node", F.col("values").alias("content")), _value_sets, lambda both, m, n: both >= MATCHES)
    families = connected_components(matching).withColumnRenamed("component", "group")
    more = stage(_connect_groups(
        stage(families, "families"), texts.withColumnRenamed("text", "content"), lambda x: list(_shingle_sets(x, shingle_words)),
        lambda both, m, n: 100 * both >= percent * (m + n - both)), "similar")
    components = connected_components(links.union(more))

    labels = (
        nodes.select("key_a", "key_b", "node").join(components, "node", "left")
        .select("key_a", "key_b", F.coalesce("component", "node").alias("component_id"))
    )
    return (
        signed.drop("signature").join(labels, ["key_a", "key_b"], "left")
        .withColumn("component_id", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")))
        .select("id", "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )
