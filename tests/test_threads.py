"""Issue threads as chats. The issue and comment records are made up for the test."""

from __future__ import annotations

import datetime as dt

from tidemark.jobs import threads as jobs
from tidemark.jobs.common import fresh_namespace
from tidemark.plans import threads as th

ISSUE_SCHEMA = "id bigint, number bigint, url string, body string, user struct<login:string,id:bigint>, updated_at timestamp_ntz"
COMMENT_SCHEMA = "id bigint, issue_url string, author_association string, body string, user struct<login:string,id:bigint>, updated_at timestamp_ntz"
BASE = "https://forge.example.invalid/api/repos/own/rep/issues"
T0 = dt.datetime(2024, 1, 1)


def chats(spark, issues, comments):
    i = spark.createDataFrame(issues, ISSUE_SCHEMA)
    c = spark.createDataFrame(comments, COMMENT_SCHEMA)
    return th.issue_messages(th.latest_records(i), th.latest_records(c))


def test_roles_and_numbering(spark):
    issues = [(1, 7, f"{BASE}/7", "It breaks", ("alice", 1), T0), (2, 8, f"{BASE}/8", None, ("bob", 2), T0)]
    comments = [
        (30, f"{BASE}/7", "COLLABORATOR", "fixed", ("carol", 3), T0),
        (10, f"{BASE}/7", "COLLABORATOR", "me too", ("alice", 1), T0),  # collaborator on own issue
        (20, f"{BASE}/7", "OWNER", "", ("dave", 4), T0),
        (40, f"{BASE}/7", "collaborator", "lower case", ("erin", 5), T0),
        (50, f"{BASE}/99", "COLLABORATOR", "orphan", ("carol", 3), T0),
        (30, f"{BASE}/7", "COLLABORATOR", "old version", ("carol", 3), T0 - dt.timedelta(days=1)),
    ]
    got = sorted((r["repo_owner"], r["repo"], r["issue_number"], r["thread_seq"], r["role"], r["content"])
                 for r in chats(spark, issues, comments).collect())
    assert got == [
        ("own", "rep", 7, 0, "user", "It breaks"),
        ("own", "rep", 7, 1, "user", "me too"),
        ("own", "rep", 7, 2, "user", ""),
        ("own", "rep", 7, 3, "assistant", "fixed"),
        ("own", "rep", 7, 4, "user", "lower case"),
        ("own", "rep", 8, 0, "user", None),
    ]


def test_frame_collect_and_replies(spark):
    msgs = chats(spark, [(1, 7, f"{BASE}/7", "body", ("alice", 1), T0)], [(10, f"{BASE}/7", "NONE", None, ("x", 9), T0)])
    replies = spark.createDataFrame([("own", "rep", 7, "summary")], "repo_owner string, repo string, issue_number bigint, content string")
    framed = th.frame_chat(msgs, replies=replies)
    seq = sorted((r["thread_seq"], r["role"]) for r in framed.collect())
    assert seq == [(0, "system"), (1, "user"), (2, "user"), (3, "assistant")]
    lists = th.collect_chat(th.frame_chat(msgs)).first()
    assert lists["message_count"] == 3
    assert [m["role"] for m in lists["messages"]] == ["system", "user", "user"]
    assert lists["messages"][2]["content"] is None


def test_project_fields_fills_missing_with_null(spark):
    c = spark.createDataFrame([(1, "u", "b", ("x", 1))], "id bigint, issue_url string, body string, user struct<login:string,id:bigint>")
    r = th.project_fields(c, th.KEEP_FIELDS, "comments").first()
    assert r["entity"] == "comments" and r["title"] is None and r["url"] is None and r["user"]["login"] == "x"


class CountingModel:
    """Answers with the number of messages; fails on a chat that says 'boom'."""

    def __call__(self, chats, max_tokens=256):
        if any("boom" in m["content"] for chat in chats for m in chat):
            raise RuntimeError("model failed")
        return [f"{len(chat)} messages" for chat in chats]


def test_failed_summaries_are_returned_and_not_stored(spark):
    issues = spark.createDataFrame(
        [(1, 7, f"{BASE}/7", "fine", ("alice", 1), T0), (2, 8, f"{BASE}/8", "boom", ("bob", 2), T0)], ISSUE_SCHEMA)
    comments = spark.createDataFrame([(10, f"{BASE}/7", "NONE", "yes", ("x", 9), T0)], COMMENT_SCHEMA)
    table = f"{fresh_namespace(spark, 'forge')}.threads"
    _, failed = jobs.summarize_threads(spark, issues, comments, CountingModel, table)
    assert [(r["issue_number"], "model failed" in r["error"]) for r in failed.collect()] == [(8, True)]
    replies = jobs.thread_rows(spark, table).where("role = 'assistant'").collect()
    assert [(r["issue_number"], r["thread_seq"], r["content"]) for r in replies] == [(7, 3, "3 messages")]
