"""Token ids as flat binary files with 64-bit document offsets.

A dataset folder holds

- ``ids/<file>``: the ids of a run of documents as unsigned little-endian integers,
  16 bits wide if the vocabulary fits and 32 otherwise;
- ``offsets/<file>``: where each of those documents begins in the file, counted in ids, and
  the file's total, as signed 64-bit integers;
- ``documents``: a Parquet table of each document's file and place in it;
- ``files``: a Parquet table with the number of ids in all files before each file.

Documents are in ascending order of their id, nulls first, across the files in
order. Both kinds of binary file can be memory-mapped. Files that no table names come from
tasks that were run again and can be ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import TextEncoder
from tidemark.session import file_system, ship_library


def _mapped(uri: str, dtype: np.dtype) -> np.ndarray:
    """A file as an array: memory-mapped on a mounted file system, read otherwise."""
    fs, path = file_system(uri)
    if fs.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with fs.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, words_apart: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encodes every whole text, appends ``end_id`` and writes the dataset folder ``path``.

    A null text is empty. Rows with equal ids are ordered by a hash of their text.
    An empty table gives a dataset without binary files. ``path`` must be new, and
    in storage that all executors reach.
    """
    spark = docs.sparkSession
    ship_library(spark)
    fs, folder = file_system(path)
    for part in ("ids", "offsets"):
        fs.create_dir(f"{folder}/{part}", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer, words_apart)
        dtype = np.dtype("<u2" if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4")
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        offsets, end = [0], np.array([end_id], dtype).tobytes()
        out, target = file_system(path)
        first = next(batches, None)
        if first is None:
            return
        with out.open_output_stream(f"{target}/ids/{name}") as file:
            for batch in [first], batches:
                for rows in batch:
                    place = len(offsets) - 1
                    for text in rows.column(1):
                        ids = np.frombuffer(encoder.encode(text.as_py()), "<u4").astype(dtype)
                        file.write(ids.tobytes() + end)
                        offsets.append(offsets[-1] + len(ids) + 1)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), pa.array([part] * len(rows), pa.int32()), pa.array([name] * len(rows)),
                         pa.array(range(place, place + len(rows)), pa.int64()),
                         pa.array(np.diff(offsets[place:]), pa.int64()),
                         pa.array([dtype.itemsize] * len(rows), pa.int32())],
                        names=["doc_id", "part", "file", "place", "n_tokens", "width"],
                    )
        with out.open_output_stream(f"{target}/offsets/{name}") as file:
            file.write(np.array(offsets, "<i8").tobytes())

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    tie = F.xxhash64("text")
    (
        rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
        .mapInArrow(write, f"doc_id {kind}, part int, file string, place long, n_tokens long, width int")
        .write.parquet(f"{path}/documents")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (
        spark.read.parquet(f"{path}/documents").groupBy("part", "file", "width").agg(F.sum("n_tokens").alias("n_tokens"))
        .select("file", "width", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
        .write.parquet(f"{path}/files")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a dataset folder, from its binary files.

    Columns: ``doc_id``; ``start``, the number of ids of all documents before it; ``n_tokens``;
    and ``ids``, little-endian unsigned 32-bit integers with the end id.
    """
    ship_library(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, ids, offsets = None, None, None
        for batch in batches:
            starts, sizes, texts = [], [], []
            _, files, places, widths, bases = (batch.column(k).to_pylist() for k in range(1, 6))
            for file, place, width, base in zip(files, places, widths, bases):
                if file != name:
                    name = file
                    ids = _mapped(f"{path}/ids/{file}", np.dtype(f"<u{width}"))
                    offsets = _mapped(f"{path}/offsets/{file}", np.dtype("<i8"))
                a, b = int(offsets[place]), int(offsets[place + 1])
                starts.append(base + a)
                sizes.append(b - a)
                texts.append(ids[a:b].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(texts, pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"],
            )

    documents, files = spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/files")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        documents.join(files.select("file", "base"), "file")
        .select("doc_id", "part", "file", "place", "width", "base")
        .mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary")
    )
