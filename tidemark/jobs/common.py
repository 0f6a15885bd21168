"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.operators.tables import ensure_namespace
from tidemark.session import fresh_name, run_dir


def fresh_namespace(spark: SparkSession, label: str) -> str:
    """A new namespace whose tables live below the shared folder."""
    ns = fresh_name(label)
    ensure_namespace(spark, ns, run_dir(spark, label))
    return ns
