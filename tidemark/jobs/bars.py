"""Bar jobs over the ``price_bars`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.jobs.common import fresh_namespace
from tidemark.operators import tables
from tidemark.operators.dedup import latest_values
from tidemark.plans import bars, inference
from tidemark.plans.correlation import return_correlation
from tidemark.reporting import report
from tidemark.sources import market
from tidemark.sources.tables import read_table

ANALYSIS_DAY = dt.date(2024, 6, 14)
LOOKUP_EXTRA_DAY = dt.date(2025, 1, 2)
RETENTION_DAYS = 31


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_bars")


def current_bars(spark: SparkSession, root: str) -> DataFrame:
    """One current row per ticker and day, latest fetch winning."""
    return bars.current_bars(_bars(spark, root))


def ticker_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How closely the daily returns of every two tickers move together."""
    return return_correlation(current_bars(spark, root))


def rolling_means(spark: SparkSession, root: str) -> DataFrame:
    """Seven- and thirty-row moving averages of the close per ticker."""
    return bars.rolling_means(current_bars(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-row sample standard deviation of the close per ticker."""
    return bars.rolling_volatility(current_bars(spark, root))


def rolling_trend(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-row least-squares trend of the close per ticker."""
    return bars.rolling_trend(current_bars(spark, root))


def ticker_indicators_on_date(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's indicators on the analysis day, computed over full history."""
    return bars.indicators_on_date(current_bars(spark, root), ANALYSIS_DAY)


def ticker_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and latest day per ticker."""
    return bars.ticker_stats(_bars(spark, root))


def retention_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Latest day of the whole table and the 31-day retention cutoff."""
    return bars.retention_cutoff(_bars(spark, root), RETENTION_DAYS)


def price_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Current close for every stored (ticker, day) and for each ticker on a later day."""
    current = current_bars(spark, root)
    requests = current.select("ticker", "day").unionByName(
        current.select("ticker").distinct().withColumn("day", F.lit(LOOKUP_EXTRA_DAY))
    ).distinct()
    return bars.lookup_price(current, requests)


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """The newest ten bars of the ticker with the most bars."""
    current = current_bars(spark, root)
    return bars.latest_bars(current, bars.busiest_ticker(current), 10)


def indicator_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Buy, hold or sell questions of at most 50 tickers from the analysis day's indicators."""
    return bars.indicator_prompts(ticker_indicators_on_date(spark, root), 50)


def ensure_bars_table(spark: SparkSession, table: str, schema=bars.BARS_SCHEMA) -> bool:
    """The bars table, partitioned by the month of its date (follows from the key)."""
    return tables.ensure_table(
        spark,
        table,
        StructType([*schema.fields, StructField(bars.BAR_PARTITION, StringType())]),
        partition_by=[bars.BAR_PARTITION],
    )


def load_bars(spark: SparkSession, table: str, fetched: DataFrame) -> tables.LoadStats:
    """Create the bars table if absent and upsert fetched bars on (ticker, date).

    Many fetch batches applied in fetch order leave, per key, the row of the
    latest fetch; so the batches are first reduced to that row per key and then
    written in one upsert instead of one write per batch. Only the months the
    batch touches are rewritten.
    """
    ensure_bars_table(spark, table)
    cleaned = tables.stage(bars.clean_bars(fetched).dropDuplicates(), "fetched-bars")
    # Two different rows of one fetch leave open which is right.
    tables.check_batch_keys(cleaned, [*bars.BAR_KEY, "fetched_at"])
    latest = latest_values(cleaned, bars.BAR_KEY, "fetched_at", ["open", "close", "volume"])
    stats = tables.upsert(spark, table, bars.with_month(latest.drop("fetched_at")), bars.BAR_KEY)
    report("load_bars", table=table, **vars(stats))
    return stats


def daily_bars_load(spark: SparkSession, root: str) -> DataFrame:
    """Upserts every fetched bar into a new bars table; the latest fetch of each (ticker, date) wins."""
    table = f"{fresh_namespace(spark, 'market')}.bars"
    load_bars(spark, table, _bars(spark, root))
    return spark.table(table).select(*bars.BARS_SCHEMA.fieldNames())


def fan_out_load(
    spark: SparkSession,
    table: str,
    tickers: str,
    start: dt.date,
    end: dt.date,
    provider,
) -> tuple[DataFrame, tables.LoadStats]:
    """One fetch per requested ticker, all in one job; successful bars upserted.

    Returns the per-ticker statuses and the upsert's counts. A failing ticker
    only fails its own status.
    """
    requests = market.ticker_requests(spark, market.parse_tickers(tickers), start, end)
    fetched, statuses = market.fetch_bars(requests, provider)
    stats = load_bars(spark, table, fetched)
    report("fan_out_load", **market.fetch_summary(statuses).first().asDict())
    return statuses, stats


def lookup_or_fetch(spark: SparkSession, table: str, requests: DataFrame, provider) -> DataFrame:
    """Answers each requested (ticker, day) close from the table, fetching only misses.

    A stored row with a close answers 'available'. The misses are fetched in
    one job and upserted; a fetched close answers 'fetched', and no row or a
    null close 'not_fetched'. The table keeps ``fetched_at``, and the latest
    fetch of a day wins.
    """
    req = requests.select("ticker", "day").distinct()
    stored = bars.current_bars(spark.table(table)).select("ticker", "day", "close")
    # Staged: the answers must reflect the table before the misses are written.
    first = tables.stage(req.join(stored, ["ticker", "day"], "left"), "lookup")
    hits = first.filter(F.col("close").isNotNull()).withColumn("outcome", F.lit("available"))
    misses = first.filter(F.col("close").isNull()).select("ticker", "day")
    fetch_req = misses.select(
        "ticker", F.col("day").alias("start"), F.date_add("day", 1).alias("end")
    )
    fetched, _ = market.fetch_bars(fetch_req, provider)
    if fetched.limit(1).count():
        batch = latest_values(fetched, bars.BAR_KEY, "fetched_at", ["open", "close", "volume"])
        tables.upsert(spark, table, bars.with_month(batch), bars.BAR_KEY)
    after = bars.current_bars(spark.table(table)).select("ticker", "day", "close")
    answered = misses.join(after, ["ticker", "day"], "left").withColumn(
        "outcome", F.when(F.col("close").isNotNull(), "fetched").otherwise("not_fetched")
    )
    return hits.unionByName(answered)


def latest_stored_day(spark: SparkSession, table: str) -> dt.date | None:
    """The latest day of a month-partitioned bars table, reading only its newest month."""
    months = [
        spec[bars.BAR_PARTITION]
        for spec in tables.partition_values(spark, table)
        if spec[bars.BAR_PARTITION] is not None
    ]
    if not months:
        return None
    newest = spark.table(table).filter(F.col(bars.BAR_PARTITION) == F.lit(max(months)))
    return newest.agg(F.max(bars.day_of("date"))).first()[0]


def expire_bars(spark: SparkSession, table: str, cutoff: dt.date) -> None:
    """Deletes bars before ``cutoff`` from a month-partitioned bars table.

    Months wholly before the cutoff's month are dropped from the catalog without
    being read; only the cutoff's own month is read and rewritten.
    """
    month = cutoff.strftime("%Y-%m")
    part = F.col(bars.BAR_PARTITION)
    tables.drop_partitions(spark, table, part < F.lit(month))
    tables.delete_where(spark, table, bars.expired_predicate(cutoff), scope=part == F.lit(month))


def _trim_summary(stats: DataFrame) -> str:
    found = stats.agg(F.count(F.lit(1)).alias("tickers"), F.sum("row_count").alias("rows")).first()
    return f"{found['rows'] or 0} rows of {found['tickers']} tickers"


def trim_retention(spark: SparkSession, table: str, days: int = RETENTION_DAYS) -> dict:
    """Per-ticker statistics, delete bars before the cutoff, statistics again.

    The cutoff is the latest day in the whole table minus ``days``, read from
    the newest month partition; an empty table is left alone. Running it again
    deletes nothing more.
    """
    before = tables.stage(bars.ticker_stats(spark.table(table)), "stats-before-trim")
    latest = latest_stored_day(spark, table)
    cutoff = None if latest is None else latest - dt.timedelta(days=days)
    if cutoff is not None:
        expire_bars(spark, table, cutoff)
    after = tables.stage(bars.ticker_stats(spark.table(table)), "stats-after-trim")
    report("trim_retention", table=table, cutoff=cutoff, **{k: _trim_summary(v) for k, v in (("before", before), ("after", after))})
    return {"before": before, "cutoff": cutoff, "after": after}


def bars_retention_trim(spark: SparkSession, root: str) -> DataFrame:
    """Loads the bars into a month-partitioned table and trims it to the retention window, twice."""
    ns = fresh_namespace(spark, "market")
    table = f"{ns}.price_bars"
    source = _bars(spark, root)
    ensure_bars_table(spark, table, source.schema)
    tables.append(spark, table, bars.with_month(source))
    trim_retention(spark, table, RETENTION_DAYS)
    trim_retention(spark, table, RETENTION_DAYS)
    return spark.table(table).select(*source.columns)


def daily_run(
    spark: SparkSession, table: str, tickers: DataFrame, provider, today: dt.date,
    start: dt.date | None = None, end: dt.date | None = None, days: int = RETENTION_DAYS,
) -> DataFrame:
    """The scheduled run: fetches the bars of ``[start, end)``, upserts them and trims the table. Returns each ticker's fetch status.

    The window defaults to yesterday, and to one day where only its start is given. A ticker without a bar in it keeps its
    older ones. Running it again for the same day changes nothing.
    """
    start = start or today - dt.timedelta(days=1)
    end = end or start + dt.timedelta(days=1)
    requests = tickers.select("ticker").where("ticker is not null").distinct().withColumns({"start": F.lit(start), "end": F.lit(end)})
    fetched, statuses = market.fetch_bars(requests, provider)
    load_bars(spark, table, fetched)
    trim_retention(spark, table, days)
    report("daily_run", start=start, end=end, **market.fetch_summary(statuses).first().asDict())
    return statuses


def table_create_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Creating the bars table twice over existing rows leaves it untouched."""
    table = f"{fresh_namespace(spark, 'market')}.bars"
    tables.ensure_table(spark, table, bars.BARS_SCHEMA)
    current = bars.current_bars(_bars(spark, root)).select(
        "ticker", F.date_format("day", "yyyy-MM-dd").alias("date"), "open", "close", "volume"
    )
    tables.append(spark, table, current)
    tables.ensure_table(spark, table, bars.BARS_SCHEMA)
    fields = spark.table(table).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


# DuckDB statements that state the same results independently, used by tests.
CURRENT_BARS_SQL = """
SELECT ticker, day, open, close, volume FROM (
  SELECT ticker,
         CAST(substr(date, 1, 10) AS DATE) AS day,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
         CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
         volume,
         row_number() OVER (PARTITION BY ticker, CAST(substr(date, 1, 10) AS DATE)
                            ORDER BY fetched_at DESC, date DESC) AS rn
  FROM price_bars)
WHERE rn = 1
"""

TICKER_RETURN_CORRELATION_SQL = f"""
WITH cb AS (SELECT ticker, day, close, lag(close) OVER (PARTITION BY ticker ORDER BY day) AS before FROM ({CURRENT_BARS_SQL}) WHERE close IS NOT NULL),
     r AS (SELECT ticker, day, close / before - 1 AS change FROM cb WHERE before <> 0)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days,
       CASE WHEN count(*) >= 2 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.day = b.day AND a.ticker < b.ticker GROUP BY ALL
"""

INDICATORS_SQL = f"""
WITH cb AS ({CURRENT_BARS_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY day) AS pos FROM cb)
SELECT ticker, day, close,
  CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS ma_7,
  CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma_30,
  CASE WHEN count(close) OVER w30 = 30 THEN stddev_samp(close) OVER w30 END AS volatility_30,
  CASE WHEN count(close) OVER w30 = 30 THEN regr_slope(close, pos) OVER w30 END AS trend_30
FROM numbered
WINDOW w7 AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

ROLLING_MEANS_SQL = f"SELECT ticker, day, close, ma_7, ma_30 FROM ({INDICATORS_SQL})"
ROLLING_VOLATILITY_SQL = f"SELECT ticker, day, volatility_30 FROM ({INDICATORS_SQL})"
ROLLING_TREND_SQL = f"SELECT ticker, day, trend_30 FROM ({INDICATORS_SQL})"
TICKER_INDICATORS_ON_DATE_SQL = (
    f"SELECT * FROM ({INDICATORS_SQL}) WHERE day = DATE '{ANALYSIS_DAY.isoformat()}'"
)

TICKER_STATS_SQL = """
SELECT ticker, count(*) AS row_count, max(CAST(substr(date, 1, 10) AS DATE)) AS latest_date
FROM price_bars GROUP BY ticker
"""

RETENTION_CUTOFF_SQL = f"""
SELECT max(CAST(substr(date, 1, 10) AS DATE)) AS latest_date,
       CAST(max(CAST(substr(date, 1, 10) AS DATE)) - INTERVAL {RETENTION_DAYS} DAY AS DATE) AS cutoff_date
FROM price_bars
"""

PRICE_LOOKUP_SQL = f"""
WITH cb AS ({CURRENT_BARS_SQL}),
req AS (SELECT ticker, day FROM cb
        UNION SELECT DISTINCT ticker, DATE '{LOOKUP_EXTRA_DAY.isoformat()}' FROM cb)
SELECT req.ticker, req.day, cb.close FROM req LEFT JOIN cb USING (ticker, day)
"""

LATEST_BARS_SQL = f"""
WITH cb AS ({CURRENT_BARS_SQL}),
pick AS (SELECT ticker FROM cb GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY day DESC) AS INTEGER) AS rank, ticker, day, open, close, volume
FROM cb WHERE ticker = (SELECT ticker FROM pick)
ORDER BY day DESC LIMIT 10
"""

DAILY_BARS_LOAD_SQL = """
SELECT ticker, date,
       CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
       CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) AS rn
      FROM price_bars) WHERE rn = 1
"""

BARS_RETENTION_TRIM_SQL = f"""
SELECT * FROM price_bars
WHERE CAST(substr(date, 1, 10) AS DATE) >=
      (SELECT max(CAST(substr(date, 1, 10) AS DATE)) - INTERVAL {RETENTION_DAYS} DAY FROM price_bars)
"""


def recommend_tickers(bars_df: DataFrame, on_date, factory, tickers_per_prompt: int = 50) -> DataFrame:
    """Asks a model for buy, hold or sell advice on one day's indicators.

    Indicators over the full history, prompts of at most ``tickers_per_prompt``
    tickers, one model answer per prompt.
    """
    indicators = bars.indicators_on_date(bars.current_bars(bars_df), on_date)
    prompts = bars.indicator_prompts(indicators, tickers_per_prompt)
    return inference.complete_prompts(prompts, "prompt", factory)


def _fmt4(col: str) -> str:
    return f"coalesce(printf('%.4f', round({col}, 4)), 'None')"


INDICATOR_PROMPTS_SQL = f"""
WITH lines AS (
  SELECT ticker, 'Ticker: ' || ticker || ', 7-day avg: ' || {_fmt4('ma_7')}
         || ', 30-day avg: ' || {_fmt4('ma_30')} || ', 30-day volatility: ' || {_fmt4('volatility_30')}
         || ', 30-day trend: ' || {_fmt4('trend_30')} AS line,
         row_number() OVER (ORDER BY ticker) - 1 AS seq
  FROM ({TICKER_INDICATORS_ON_DATE_SQL}))
SELECT CAST(seq // 50 + 1 AS INTEGER) AS prompt_no, CAST(count(*) AS INTEGER) AS tickers,
       '{bars.PROMPT_HEADER}' || chr(10) || string_agg(line, chr(10) ORDER BY seq) AS prompt
FROM lines GROUP BY seq // 50
"""

TABLE_CREATE_IF_ABSENT_SQL = """
SELECT * FROM (VALUES (1, 'ticker', 'string'), (2, 'date', 'string'), (3, 'open', 'double'),
                      (4, 'close', 'double'), (5, 'volume', 'bigint'))
  AS t(position, column_name, data_type)
"""


def bar_fetch_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: raw rows, repeats, corrected days, missing closes and volumes, timed dates."""
    return bars.fetch_quality(_bars(spark, root))


BAR_FETCH_QUALITY_SQL = """
WITH r AS (SELECT ticker, date, CAST(substr(date, 1, 10) AS DATE) AS day,
                  CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
                  CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
                  volume, fetched_at FROM price_bars),
d AS (SELECT ticker, day, count(*) AS n,
             count(DISTINCT (date, open, close, volume, fetched_at)) AS distinct_rows,
             count(DISTINCT fetched_at) AS fetches,
             count(*) FILTER (WHERE length(date) > 10) AS timed,
             arg_max_null(close, fetched_at) AS close, arg_max_null(volume, fetched_at) AS volume
      FROM r GROUP BY ticker, day)
SELECT ticker, CAST(sum(n) AS BIGINT) AS raw_rows, CAST(sum(n - distinct_rows) AS BIGINT) AS repeated_rows,
       count(*) AS days, count(*) FILTER (WHERE fetches > 1) AS corrected_days,
       count(*) FILTER (WHERE close IS NULL) AS missing_close_days,
       count(*) FILTER (WHERE volume IS NULL) AS missing_volume_days,
       CAST(sum(timed) AS BIGINT) AS timed_dates
FROM d GROUP BY ticker
"""
