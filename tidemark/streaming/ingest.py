"""Ingesting newly arrived files into tables with Structured Streaming.

Each micro-batch of new files is written into a table with ``foreachBatch``:
records are merged so that the newest version of a key wins, which makes the
result independent of arrival order and makes a replayed batch a no-op. The
file source records which files it has consumed in the checkpoint, so a
restarted stream resumes where it stopped and skips applied files.

There is no watermark: late corrections and late reviews must be applied, not
dropped, so state (where there is any) is kept for every key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.jobs.bars import expire_bars, latest_stored_day
from tidemark.operators import tables
from tidemark.plans import bars as bar_plans
from tidemark.plans import warehouse as wh


def file_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def run_available(stream_writer) -> StreamingQuery:
    """Processes everything available now, in as many batches as configured, then stops."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def ingest_latest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    keys: Sequence[str],
    order_by: str,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    after_batch: Callable[[SparkSession, str], None] | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merges each batch of new files into ``table``, newest version per key winning.

    ``prepare`` turns raw file rows into table rows; ``after_batch`` runs after
    each merge (a retention trim, say). Progress is recorded in
    ``checkpoint`` after every batch.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        tables.merge_latest(batch.sparkSession, table, rows, keys, order_by)
        if after_batch:
            after_batch(batch.sparkSession, table)

    stream = file_stream(spark, source, schema, fmt, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    query = run_available(writer)
    # Batches run in the stream's own session; the caller's may hold an older listing.
    spark.catalog.refreshTable(table)
    return query


BARS_STORE_SCHEMA = StructType(
    [*bar_plans.BARS_SCHEMA.fields]
).add("fetched_at", "timestamp_ntz").add(bar_plans.BAR_PARTITION, "string")


def ensure_bar_store(spark: SparkSession, table: str) -> None:
    """The streamed bars table: bars plus their fetch time, partitioned by month."""
    tables.ensure_table(spark, table, BARS_STORE_SCHEMA, partition_by=[bar_plans.BAR_PARTITION])


def ingest_bars(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    retain_days: int | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upserts newly arrived bar files on (ticker, date); latest fetch wins.

    NaN prices are stored as null. With ``retain_days`` the table is trimmed
    after each batch to the window ending at its latest day.
    """
    ensure_bar_store(spark, table)

    def prepare(df: DataFrame) -> DataFrame:
        return bar_plans.with_month(bar_plans.clean_bars(df))

    def trim(session: SparkSession, name: str) -> None:
        latest = latest_stored_day(session, name)
        if latest is not None:
            expire_bars(session, name, latest - dt.timedelta(days=retain_days))

    return ingest_latest(
        spark, source, schema, table, bar_plans.BAR_KEY, "fetched_at", checkpoint,
        prepare=prepare, after_batch=trim if retain_days is not None else None,
        max_files_per_trigger=max_files_per_trigger,
    )


NPS_SCHEMA = StructType().add("year_month", "string").add("reviews", "long").add(
    "promoters", "long"
).add("detractors", "long").add("nps", "double")


def running_review_nps(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps the monthly NPS-style score current as review files arrive.

    A streaming aggregation per creation month holds the running counts in
    state; each batch publishes the months it changed (update mode) and they
    replace those months' rows in ``table``. Reviews of old months arriving
    late are counted in their own month.
    """
    tables.ensure_table(spark, table, NPS_SCHEMA)
    reviews = wh.stg_order_reviews(file_stream(spark, source, schema, "parquet", max_files_per_trigger))
    score = F.col("review_score")
    counts = reviews.groupBy(wh.year_month("review_creation_ts").alias("year_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(score == 5).alias("promoters"),
        F.count_if(score.isin(1, 2, 3)).alias("detractors"),
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        scored = batch.withColumn(
            "nps", F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("reviews")
        )
        tables.upsert(batch.sparkSession, table, scored, ["year_month"])

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    query = run_available(writer)
    spark.catalog.refreshTable(table)
    return query
