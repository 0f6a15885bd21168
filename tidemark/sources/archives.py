"""CSV files inside zip archives.

A zip cannot be split, so each archive is one task: ``binaryFile`` lists and
loads the archives, and ``mapInPandas`` opens each one with ``zipfile`` and
parses its CSV members with the ``csv`` module. Many archives are read in
parallel; one archive is bounded by ``binaryFile``'s 2 GB limit.
"""

from __future__ import annotations

import csv
import io
import posixpath
import uuid
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import ship_library

ROWS_SCHEMA = "archive string, seed string, line long, fields array<string>"

# Marks the catalog tables that replace_seeds made.
SEED_COMMENT = "seed from a zip archive"


class ArchiveError(ValueError):
    """An archive that is not a zip, holds no CSV, or holds two CSVs of one name."""


def _csv_members(archive: str, content: bytes) -> list[tuple[str, bytes]]:
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as e:
        raise ArchiveError(f"{archive} is not a zip archive") from e
    members = []
    seen: dict[str, str] = {}
    for info in zf.infolist():
        if info.is_dir() or not info.filename.lower().endswith(".csv"):
            continue
        seed = posixpath.basename(info.filename)[: -len(".csv")]
        if seed in seen:
            raise ArchiveError(
                f"{archive} holds two CSVs named {seed!r}: {seen[seed]} and {info.filename}"
            )
        seen[seed] = info.filename
        members.append((seed, zf.read(info)))
    if not members:
        raise ArchiveError(f"{archive} holds no CSV file")
    return members


def _explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, content in zip(batch["path"], batch["content"]):
            for seed, data in _csv_members(archive, bytes(content)):
                reader = csv.reader(io.StringIO(data.decode("utf-8-sig"), newline=""))
                rows = list(reader)
                header, body = (rows[0], rows[1:]) if rows else ([], [])
                out = pd.DataFrame(
                    {
                        "archive": archive,
                        "seed": seed,
                        "line": range(0, len(body) + 1),
                        "fields": [header] + body,
                    }
                )
                yield out


def read_zipped_csv(spark: SparkSession, archives: Sequence[str] | str) -> DataFrame:
    """Every CSV at any depth of the archives, one row per CSV row.

    ``line`` 0 is the header, data rows count from 1 in file order; ``fields``
    holds the row's values after unquoting. Seeds are named by base name
    without ``.csv``; a bad archive, one without CSVs, or two CSVs with one base
    name (across all archives too) fail the job.
    """
    paths = [archives] if isinstance(archives, str) else list(archives)
    ship_library(spark)
    files = spark.read.format("binaryFile").load(paths)
    return files.mapInPandas(_explode_archives, ROWS_SCHEMA)


def seed_rows(rows: DataFrame) -> DataFrame:
    """Data rows only: (seed, line, n_fields)."""
    return rows.filter(F.col("line") > 0).select(
        "seed", "line", F.size("fields").cast("int").alias("n_fields")
    )


def check_unique_seeds(rows: DataFrame) -> None:
    """Two archives holding a CSV of the same base name is an error."""
    clash = (
        rows.filter(F.col("line") == 0)
        .groupBy("seed")
        .agg(F.count_distinct("archive").alias("n"))
        .filter("n > 1")
        .limit(1)
        .collect()
    )
    if clash:
        raise ArchiveError(f"several archives hold a CSV named {clash[0]['seed']!r}")


def seed_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The rows of each seed as a table of string columns named by its header.

    The seed names and headers are the only values brought to the driver.
    """
    headers = rows.filter(F.col("line") == 0).select("seed", "fields").collect()
    out = {}
    for h in headers:
        data = rows.filter((F.col("seed") == h["seed"]) & (F.col("line") > 0))
        out[h["seed"]] = data.select(
            *[F.col("fields")[i].alias(name) for i, name in enumerate(h["fields"])]
        )
    return out


def replace_seeds(rows: DataFrame, seeds_root: str, namespace: str) -> dict[str, str]:
    """Makes the archives' CSVs the current seed set of ``namespace``.

    Each seed is written as CSV to a new folder ``<seeds_root>/<run>/<seed>``
    and the table ``<namespace>.<seed>`` is pointed at it. Tables of seeds that
    the new set lacks are taken out of the catalog. No file is deleted; earlier
    sets stay readable in their own folders. Returns seed name to folder.
    """
    check_unique_seeds(rows)
    spark = rows.sparkSession
    run = f"{seeds_root.rstrip('/')}/set-{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    written = {}
    for seed, table in seed_tables(rows).items():
        path = f"{run}/{seed}"
        table.write.option("header", True).option("escape", '"').csv(path)
        name = f"{namespace}.{seed}"
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external seed table")
            spark.sql(f"DROP TABLE {name}")  # metadata only: the files stay
        spark.sql(
            f"CREATE TABLE {name} USING csv OPTIONS (header 'true', escape '\"', multiLine 'true') "
            f"LOCATION '{path}' COMMENT '{SEED_COMMENT}'"
        )
        written[seed] = path
    current = {seed.lower() for seed in written}
    for t in spark.catalog.listTables(namespace):
        if t.description == SEED_COMMENT and t.tableType == "EXTERNAL" and t.name.lower() not in current:
            spark.sql(f"DROP TABLE {namespace}.{t.name}")
    return written
