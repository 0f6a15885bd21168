"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from types import ModuleType

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "tidemark") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs stage intermediate tables and write their own tables below it, so every
    executor sees them and a lost executor does not lose them. When the session
    has no checkpoint folder (a bare local session), one is created and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def arrow_uri(uri: str) -> str:
    """A Spark path as PyArrow spells it: Hadoop's connectors for S3 have schemes of their own."""
    scheme, mark, rest = uri.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else uri


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """PyArrow's file system for a Spark path, and the path in it."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(arrow_uri(uri)) if "://" in uri else (pafs.LocalFileSystem(), uri)


def fresh_name(prefix: str) -> str:
    """A catalog-safe identifier that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Settings for large inputs on a cluster with ``total_cores`` executor cores.

    Many shuffle partitions that adaptive execution coalesces towards 256 MB,
    skewed join partitions split, scans cut at 256 MB, and a broadcast only for
    a side measured at runtime below 64 MB.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(max(200, total_cores * 4)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
    }


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: ModuleType) -> None:
    """Makes a package importable in Python workers, once per Spark context.

    Functions that run in Python workers (``mapInPandas``, models) are pickled
    by reference to their module, so workers must be able to import the
    package. When it is not installed on the executors, this zips its ``.py``
    files into the shared folder and adds the archive with ``addPyFile``, which
    puts it on every worker's path.
    """
    root = os.path.dirname(os.path.abspath(package.__file__))
    key = (spark.sparkContext.applicationId, root)
    if key in _SHIPPED:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(root):
            dirs[:] = sorted(d for d in dirs if d not in ("__pycache__", "tests"))
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{run_dir(spark, 'py')}/{package.__name__.split('.')[0]}.zip"
    fs, path = file_system(target)
    fs.create_dir(os.path.dirname(path), recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)


def ship_library(spark: SparkSession) -> None:
    """Makes this library importable in Python workers (see ``ship_package``)."""
    import tidemark

    ship_package(spark, tidemark)
