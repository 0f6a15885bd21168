"""URL filtering with pattern rules found by their rarest token.

Each rule is filed under the one of its literal tokens that the fewest URLs have. A URL's
own tokens fetch the rules to try, and only their regular expressions run. So the
cost of a URL hardly depends on the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_library

_TOKEN = "[^./?#&=_-]+"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        """A regular expression over the host followed by the path."""
        return rf"(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every URL of this rule has whole: the last one of a path may go on in the URL."""
        ends = not re.search(_TOKEN + r"\Z", self.path)
        found = re.findall(_TOKEN, self.name)
        return found if ends else found[:-1]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A to Z lower-cased, and the path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _index(rules: list[UrlRule], urls: DataFrame) -> dict[str, list[UrlRule]]:
    """The rules by the token that the fewest rows of ``urls`` have, counted over all rows."""
    known = sorted({t for r in rules for t in r.tokens})
    tokens = F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({_TOKEN})"), F.lit(1))))
    counts = {r.token: r["count"] for r in urls.select(tokens.alias("token")).where(F.col("token").isin(known)).groupBy("token").count().collect()}
    index = defaultdict(list)
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t))].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", url_col: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` to each row.

    Where no rule matches, ``rule`` is null and ``verdict`` is ``default``. Rules of equal length are tried by name.
    Columns named like an output are replaced. The rules are sent to every task, so they must fit there;
    a rule needs at least one literal token. An empty table stays empty.
    """
    if bare := [r.name for r in rules if not r.tokens]:
        raise ValueError(f"rules without a whole token: {bare}")
    ship_library(pages.sparkSession)
    host, path = host_and_path(F.col(url_col))
    rows = pages.drop("host", "path", "rule", "verdict") if url_col not in ("host", "path", "rule", "verdict") else pages
    rows = rows.withColumns({"host": host, "path": path})
    index = _index(rules, rows)
    hosts, paths = rows.columns.index("host"), rows.columns.index("path")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = re.compile(_TOKEN)
        compiled = {k: [(r, re.compile(r.pattern)) for r in v] for k, v in index.items()}
        for batch in batches:
            found = []
            for host, path in zip(batch.column(hosts).to_pylist(), batch.column(paths).to_pylist()):
                url = host + path
                tried = [x for t in set(token.findall(url)) for x in compiled.get(t, ())]
                fits = [r for r, pattern in tried if pattern.match(url)]
                found.append(min(fits, key=lambda r: (-len(r.name), r.name), default=None))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r and r.name for r in found], pa.string()),
                 pa.array([r.verdict if r else default for r in found], pa.string())],
                names=[*batch.schema.names, "rule", "verdict"],
            )

    schema = rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}).schema
    return rows.mapInArrow(judge, schema)
