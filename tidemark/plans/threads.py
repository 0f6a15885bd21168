"""Issue threads as chats.

An issue and its comments become numbered messages: the issue body first, as
the user, then the comments in id order. A comment counts as the assistant
only when a collaborator other than the issue's author wrote it. Threads are
keyed by (repo_owner, repo, issue_number).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key

THREAD_KEY = ["repo_owner", "repo", "issue_number"]
MESSAGE_KEY = THREAD_KEY + ["thread_seq"]
KEEP_FIELDS = ["id", "url", "title", "issue_url", "author_association", "body", "user"]
TRUSTED_ASSOCIATIONS = ("COLLABORATOR",)
SYSTEM_PROMPT = (
    "Summarize this GitHub Issue thread and identify options for addressing the "
    "original issue! Output as markdown."
)


def project_fields(records: DataFrame, keep_fields: Sequence[str], entity: str) -> DataFrame:
    """The listed fields a record carries; the ones it lacks as null strings."""
    cols: list[Column] = [F.lit(entity).alias("entity")]
    for f in keep_fields:
        cols.append(F.col(f) if f in records.columns else F.lit(None).cast("string").alias(f))
    return records.select(*cols)


def latest_records(records: DataFrame, key: str = "id", order_by: str = "updated_at") -> DataFrame:
    """One row per record id: its latest-updated version."""
    return latest_per_key(records, [key], [order_by])


def issue_messages(
    issues: DataFrame,
    comments: DataFrame,
    trusted: Iterable[str] = TRUSTED_ASSOCIATIONS,
) -> DataFrame:
    """Numbered chat messages of every issue: thread_seq 0 the issue, then comments.

    ``issues`` and ``comments`` hold one row per id. Comments whose
    ``issue_url`` matches no issue url are dropped.
    """
    owner_repo = F.regexp_extract("url", r"/repos/([^/]+)/([^/]+)/", 1)
    repo_name = F.regexp_extract("url", r"/repos/([^/]+)/([^/]+)/", 2)
    threads = issues.select(
        F.col("url").alias("_thread_url"),
        owner_repo.alias("repo_owner"),
        repo_name.alias("repo"),
        F.col("number").alias("issue_number"),
        F.col("user.login").alias("_author"),
        F.col("body").alias("_issue_body"),
    )
    opening = threads.select(
        *THREAD_KEY,
        F.lit(0).cast("long").alias("thread_seq"),
        F.lit("user").alias("role"),
        F.col("_issue_body").alias("content"),
    )
    joined = comments.select(
        F.col("issue_url").alias("_thread_url"),
        F.col("id").alias("_comment_id"),
        "author_association",
        F.col("user.login").alias("_login"),
        "body",
    ).join(threads.drop("_issue_body"), "_thread_url")
    assistant = F.col("author_association").isin(list(trusted)) & ~F.col("_login").eqNullSafe(
        F.col("_author")
    )
    seq = F.row_number().over(Window.partitionBy("_thread_url").orderBy("_comment_id"))
    replies = joined.select(
        *THREAD_KEY,
        seq.cast("long").alias("thread_seq"),
        F.when(assistant, "assistant").otherwise("user").alias("role"),
        F.col("body").alias("content"),
    )
    return opening.unionByName(replies)


def frame_chat(
    messages: DataFrame, system_prompt: str = SYSTEM_PROMPT, replies: DataFrame | None = None
) -> DataFrame:
    """A system message at 0 before each thread, messages shifted by one.

    Messages are numbered from zero, so each thread has exactly one row at 0;
    the system rows are derived from those rows, with no shuffle.
    ``replies`` (thread key and ``content``) are appended after the last
    message of their thread with the assistant role.
    """
    shifted = messages.withColumn("thread_seq", F.col("thread_seq") + 1)
    system = messages.filter(F.col("thread_seq") == 0).select(
        *THREAD_KEY,
        F.lit(0).cast("long").alias("thread_seq"),
        F.lit("system").alias("role"),
        F.lit(system_prompt).alias("content"),
    )
    framed = system.unionByName(shifted.select(*MESSAGE_KEY, "role", "content"))
    if replies is None:
        return framed
    last = framed.groupBy(*THREAD_KEY).agg(F.max("thread_seq").alias("_last"))
    tail = replies.join(last, THREAD_KEY).select(
        *THREAD_KEY,
        (F.col("_last") + 1).alias("thread_seq"),
        F.lit("assistant").alias("role"),
        F.col("content"),
    )
    return framed.unionByName(tail)


def collect_chat(messages: DataFrame) -> DataFrame:
    """Each thread's messages as the ordered {role, content} list a chat model takes."""
    gathered = messages.groupBy(*THREAD_KEY).agg(
        F.sort_array(F.collect_list(F.struct("thread_seq", "role", "content"))).alias("_m")
    )
    msgs = F.transform("_m", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return gathered.select(
        *THREAD_KEY, msgs.alias("messages"), F.size("_m").cast("int").alias("message_count")
    )


def thread_activity(issues: DataFrame, comments: DataFrame) -> DataFrame:
    """Per repository and month: issues opened, comments, distinct commenters and
    the share of comments written by collaborators other than the issue author.

    ``issues`` and ``comments`` hold one row per id. Both sides are aggregated
    per (repository, month) before they meet, so the join is one row to one.
    """
    repo = F.regexp_extract("url", r"/repos/([^/]+/[^/]+)/", 1)
    month = F.date_format("created_at", "yyyy-MM")
    opened = issues.groupBy(repo.alias("repository"), month.alias("year_month")).agg(
        F.count(F.lit(1)).alias("issues_opened")
    )
    authors = issues.select(F.col("url").alias("_thread_url"), F.col("user.login").alias("_author"))
    c = comments.join(authors, comments["issue_url"] == authors["_thread_url"], "left")
    helper = (F.col("author_association") == "COLLABORATOR") & ~F.col("user.login").eqNullSafe(F.col("_author"))
    said = c.groupBy(
        F.regexp_extract("issue_url", r"/repos/([^/]+/[^/]+)/", 1).alias("repository"),
        month.alias("year_month"),
    ).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("user.login").alias("commenters"),
        F.count_if(helper).alias("_helper"),
    )
    both = opened.join(said, ["repository", "year_month"], "full_outer")
    return both.select(
        "repository",
        "year_month",
        F.coalesce("issues_opened", F.lit(0)).cast("long").alias("issues_opened"),
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        F.coalesce("commenters", F.lit(0)).cast("long").alias("commenters"),
        (F.col("_helper") / F.col("comments")).alias("collaborator_share"),
    )
