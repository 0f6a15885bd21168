"""Thread jobs over the ``issues`` and ``issue_comments`` tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions import key_bucket, ntz
from tidemark.jobs.common import fresh_namespace
from tidemark.operators import tables
from tidemark.plans import inference
from tidemark.plans import threads as th
from tidemark.reporting import report
from tidemark.sources.tables import read_table

STORE_SPLIT = dt.datetime(2024, 1, 1)
THREAD_SCHEMA = StructType(
    [
        StructField("repo_owner", StringType()),
        StructField("repo", StringType()),
        StructField("issue_number", LongType()),
        StructField("thread_seq", LongType()),
        StructField("role", StringType()),
        StructField("content", StringType()),
    ]
)


def _records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "issues"), read_table(spark, root, "issue_comments")


def issue_field_projection(spark: SparkSession, root: str) -> DataFrame:
    """Issue and comment records reduced to the fields a chat needs."""
    issues, comments = _records(spark, root)
    return th.project_fields(issues, th.KEEP_FIELDS, "issues").unionByName(
        th.project_fields(comments, th.KEEP_FIELDS, "comments")
    )


def _messages(issues: DataFrame, comments: DataFrame) -> DataFrame:
    return th.issue_messages(th.latest_records(issues), th.latest_records(comments))


def issue_chat_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every issue and its comments as a numbered chat with user and assistant roles."""
    return _messages(*_records(spark, root))


def framed_chat_messages(spark: SparkSession, root: str) -> DataFrame:
    """Issue chats with the system prompt first, numbered from zero."""
    return th.frame_chat(_messages(*_records(spark, root)))


def chat_message_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each thread's framed messages as the ordered list a chat model takes."""
    return th.collect_chat(th.frame_chat(_messages(*_records(spark, root))))


def latest_record_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merges comment records on id into a table, the latest update winning."""
    comments = read_table(spark, root, "issue_comments")
    table = f"{fresh_namespace(spark, 'forge')}.issue_comments"
    comment_store(spark, table, comments.schema)
    tables.merge_records(spark, table, with_comment_bucket(comments))
    return spark.table(table).drop("bucket")


BUCKETS = 16


def store_threads(spark: SparkSession, table: str, messages: DataFrame) -> tables.LoadStats:
    """Create the thread table if absent and upsert messages on their four keys.

    The table is partitioned by a hash bucket of the thread key, so an upsert
    rewrites only the buckets of the threads it changes.
    """
    tables.ensure_table(
        spark,
        table,
        StructType([*THREAD_SCHEMA.fields, StructField("bucket", IntegerType())]),
        partition_by=["bucket"],
    )
    bucketed = messages.withColumn("bucket", key_bucket(th.THREAD_KEY, BUCKETS))
    stats = tables.upsert(spark, table, bucketed, th.MESSAGE_KEY)
    report("store_threads", table=table, **vars(stats))
    return stats


def thread_rows(spark: SparkSession, table: str) -> DataFrame:
    """The stored messages without the storage bucket."""
    return spark.table(table).select(*THREAD_SCHEMA.fieldNames())


def comment_store(spark: SparkSession, table: str, schema: StructType) -> None:
    """A comment table partitioned by a hash bucket of the comment id."""
    tables.ensure_table(
        spark,
        table,
        StructType([*schema.fields, StructField("bucket", IntegerType())]),
        partition_by=["bucket"],
    )


def with_comment_bucket(records: DataFrame) -> DataFrame:
    return records.withColumn("bucket", key_bucket(["id"], BUCKETS))


def thread_store_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upserts threads as of the start of 2024, then all threads, into a thread table."""
    issues, comments = _records(spark, root)
    early = F.col("updated_at") < ntz(STORE_SPLIT)
    before = th.frame_chat(_messages(issues.filter(early), comments.filter(early)))
    after = th.frame_chat(_messages(issues, comments))
    table = f"{fresh_namespace(spark, 'forge')}.threads"
    store_threads(spark, table, before)
    store_threads(spark, table, after)
    return thread_rows(spark, table)


_ISSUES_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
   FROM issues) WHERE rn = 1)"""
_COMMENTS_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
   FROM issue_comments) WHERE rn = 1)"""


def _messages_sql(issues: str, comments: str) -> str:
    return f"""
SELECT regexp_extract(i.url, '/repos/([^/]+)/([^/]+)/', 1) AS repo_owner,
       regexp_extract(i.url, '/repos/([^/]+)/([^/]+)/', 2) AS repo,
       i.number AS issue_number, 0::BIGINT AS thread_seq, 'user' AS role, i.body AS content
FROM {issues} i
UNION ALL
SELECT regexp_extract(i.url, '/repos/([^/]+)/([^/]+)/', 1),
       regexp_extract(i.url, '/repos/([^/]+)/([^/]+)/', 2),
       i.number, row_number() OVER (PARTITION BY i.url ORDER BY c.id),
       CASE WHEN c.author_association = 'COLLABORATOR'
             AND c."user".login IS DISTINCT FROM i."user".login THEN 'assistant' ELSE 'user' END,
       c.body
FROM {comments} c JOIN {issues} i ON c.issue_url = i.url
"""


ISSUE_CHAT_MESSAGES_SQL = _messages_sql(_ISSUES_LATEST, _COMMENTS_LATEST)


def _framed_sql(messages: str) -> str:
    return f"""
SELECT DISTINCT repo_owner, repo, issue_number, 0::BIGINT AS thread_seq, 'system' AS role,
       '{th.SYSTEM_PROMPT}' AS content FROM ({messages})
UNION ALL
SELECT repo_owner, repo, issue_number, thread_seq + 1, role, content FROM ({messages})
"""


FRAMED_CHAT_MESSAGES_SQL = _framed_sql(ISSUE_CHAT_MESSAGES_SQL)

CHAT_MESSAGE_LISTS_SQL = f"""
SELECT repo_owner, repo, issue_number,
       list({{'role': role, 'content': content}} ORDER BY thread_seq) AS messages,
       CAST(count(*) AS INTEGER) AS message_count
FROM ({FRAMED_CHAT_MESSAGES_SQL}) GROUP BY repo_owner, repo, issue_number
"""

ISSUE_FIELD_PROJECTION_SQL = """
SELECT 'issues' AS entity, id, url, title, NULL::VARCHAR AS issue_url, author_association, body, "user"
FROM issues
UNION ALL
SELECT 'comments', id, url, NULL::VARCHAR, issue_url, author_association, body, "user"
FROM issue_comments
"""

LATEST_RECORD_MERGE_SQL = f"SELECT * EXCLUDE (rn) FROM {_COMMENTS_LATEST}"

_EARLY = "WHERE updated_at < TIMESTAMP '2024-01-01'"
_ISSUES_EARLY = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
   FROM issues {_EARLY}) WHERE rn = 1)"""
_COMMENTS_EARLY = f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
   FROM issue_comments {_EARLY}) WHERE rn = 1)"""

THREAD_STORE_UPSERT_SQL = f"""
WITH before AS ({_framed_sql(_messages_sql(_ISSUES_EARLY, _COMMENTS_EARLY))}),
after AS ({FRAMED_CHAT_MESSAGES_SQL})
SELECT * FROM after
UNION ALL
SELECT b.* FROM before b ANTI JOIN after a USING (repo_owner, repo, issue_number, thread_seq)
"""


def summarize_threads(
    spark: SparkSession,
    issues: DataFrame,
    comments: DataFrame,
    factory,
    table: str,
    max_tokens: int = 256,
) -> tuple[tables.LoadStats, DataFrame]:
    """Summarises every thread and upserts its messages plus the reply.

    With n comments: 0 is the system prompt, 1 the issue, 2..n+1 the comments
    and n+2 the model's reply. The replies are staged once, so each thread is
    sent to the model once per run. A thread whose call fails is stored without
    a reply; those threads are returned with their ``error``.
    """
    framed = th.frame_chat(_messages(issues, comments))
    chats = th.collect_chat(framed)
    answers = tables.stage(
        inference.complete_chats(chats, "messages", factory, max_tokens)
        .select(*th.THREAD_KEY, F.col("reply").alias("content"), "error"),
        "replies",
    )
    replies = answers.filter(F.col("error").isNull()).drop("error")
    stats = store_threads(spark, table, th.frame_chat(_messages(issues, comments), replies=replies))
    return stats, answers.filter(F.col("error").isNotNull()).drop("content")


def thread_activity(spark: SparkSession, root: str) -> DataFrame:
    """Issues opened, comments, commenters and collaborator share per repository and month."""
    issues, comments = _records(spark, root)
    return th.thread_activity(th.latest_records(issues), th.latest_records(comments))


THREAD_ACTIVITY_SQL = f"""
WITH i AS {_ISSUES_LATEST}, c AS {_COMMENTS_LATEST},
o AS (SELECT regexp_extract(url, '/repos/([^/]+/[^/]+)/', 1) AS repository,
             strftime(created_at, '%Y-%m') AS year_month, count(*) AS issues_opened
      FROM i GROUP BY 1, 2),
s AS (SELECT regexp_extract(c.issue_url, '/repos/([^/]+/[^/]+)/', 1) AS repository,
             strftime(c.created_at, '%Y-%m') AS year_month, count(*) AS comments,
             count(DISTINCT c."user".login) AS commenters,
             count(*) FILTER (WHERE c.author_association = 'COLLABORATOR'
                              AND c."user".login IS DISTINCT FROM i."user".login) AS helper
      FROM c LEFT JOIN i ON c.issue_url = i.url GROUP BY 1, 2)
SELECT coalesce(o.repository, s.repository) AS repository, coalesce(o.year_month, s.year_month) AS year_month,
       coalesce(o.issues_opened, 0) AS issues_opened, coalesce(s.comments, 0) AS comments,
       coalesce(s.commenters, 0) AS commenters, s.helper / s.comments AS collaborator_share
FROM o FULL OUTER JOIN s ON o.repository = s.repository AND o.year_month = s.year_month
"""
