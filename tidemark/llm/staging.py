"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import run_dir


def stage(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Writes a table below the shared folder and returns it as read back.

    This computes ``df`` once, cuts its lineage and survives the loss of executors.
    The files stay until the shared folder is cleared. ``rows_per_file`` limits how many rows of several megabytes
    are read at once; 0 sets no limit.
    """
    path = f"{run_dir(df.sparkSession, label)}/table"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
