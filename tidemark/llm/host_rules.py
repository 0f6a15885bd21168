"""Quality rules judged by host.

The documents that fail each rule are counted by host. A host's failure rate is shrunk
towards the rate of all hosts with a beta prior, whose strength comes from how much the
hosts differ, so that a host with few documents is not condemned by chance. A host whose shrunk
rate exceeds the limit for any rule is rejected with all its documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage
from tidemark.session import ship_library

_SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``MEASURES`` for one text; all 0 for null."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(map(text.count, _BLANKS))
    symbols = sum(map(text.count, _SYMBOLS))
    lines = [x for x in text.split("\n") if x.strip(_BLANKS)]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        times, covered = Counter(runs), 0
        for at, run in enumerate(runs):
            if times[run] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces the text column by counts over each whole text.

    ``n_words``: runs of characters other than ASCII white space; ``word_chars``: characters in them;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in runs of three words that occur more than once in the text.
    """
    ship_library(docs.sparkSession)
    rest = [c for c in docs.columns if c != text_col and c not in MEASURES]
    rows = docs.select(*rest, F.col(text_col).cast("string").alias("_text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure_text(x.as_py()) for x in batch.column(len(rest))]
            counts = [pa.array([x[k] for x in found], pa.int64()) for k in range(len(MEASURES))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *counts], names=[*rest, *MEASURES])

    schema = rows.select(*rest, *(F.lit(0).cast("long").alias(c) for c in MEASURES)).schema
    return rows.mapInArrow(measure, schema)


def judge_hosts(docs: DataFrame, rules: list[str], host_col: str = "source", limit: float = 0.5) -> DataFrame:
    """Adds ``host_rejected`` to documents with a boolean column for each rule, true where the document fails it.

    A null in a rule's column counts as passed. Documents without a host form one host. With a single
    host, or hosts that differ no more than chance allows, every host gets the common rate.
    ``docs`` is read twice. An empty table stays empty.
    """
    rows = docs.drop("host_rejected")
    fails = [F.sum(F.coalesce(F.col(r), F.lit(False)).cast("long")).alias(f"_f{k}") for k, r in enumerate(rules)]
    hosts = stage(rows.groupBy(F.col(host_col).alias("_host")).agg(F.count("*").alias("_n"), *fails), "hosts")

    n = F.col("_n")
    pooled = hosts.agg(F.sum("_n").alias("n"), *(F.sum(f"_f{k}").alias(f"f{k}") for k in range(len(rules)))).first()
    rates = [(pooled[f"f{k}"] or 0) / (pooled.n or 1) for k in range(len(rules))]
    spread = hosts.agg(
        F.count("*").alias("hosts"), F.sum(n * n).cast("double").alias("squares"),
        *(F.sum(n * (F.col(f"_f{k}") / n - F.lit(rate)) ** 2).alias(f"s{k}") for k, rate in enumerate(rates)),
    ).first()

    rejected = F.lit(False)
    for k, rate in enumerate(rates):
        strength = _prior_strength(rate, pooled.n or 0, spread.hosts, spread.squares or 0.0, spread[f"s{k}"] or 0.0)
        shrunk = F.lit(rate) if strength is None else (F.col(f"_f{k}") + F.lit(rate * strength)) / (n + F.lit(strength))
        rejected = rejected | (shrunk > F.lit(limit))
    verdicts = hosts.select("_host", rejected.alias("host_rejected"))
    return rows.join(verdicts, F.col(host_col).eqNullSafe(F.col("_host"))).drop("_host")


def _prior_strength(rate: float, n: int, hosts: int, squares: float, spread: float) -> float | None:
    """The beta prior's number of pseudo-documents by the method of moments; None if hosts do not differ."""
    free = n - squares / n if n else 0.0
    noise = rate * (1 - rate)
    between = (spread - (hosts - 1) * noise) / free if free > 0 else 0.0
    return max(noise / between - 1, 0.0) if between > 0 else None
