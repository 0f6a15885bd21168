"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is an ascending array of up to ``SIZE`` distinct 64-bit hashes. That of a whole is
merged from those of its parts. Two fingerprints estimate how much their texts resemble each other, with a
standard error of at most 0.045, and how much of one is contained in the other. Texts with fewer shingles
than ``SIZE`` are compared exactly. All functions are built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5

_BLANK = " \t\n\x0b\f\r"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time per row, also inside lambda functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _lowest(hashes: Column) -> Column:
    return F.slice(F.array_distinct(F.sort_array(hashes)), 1, SIZE)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; empty for null and for texts without words.

    Words are separated by ASCII white space. A text with fewer than ``SHINGLE_WORDS`` words is one shingle.
    """
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(_BLANK)), r"[\x20\x09-\x0D]+")
    hashes = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(1)))
        found = _lowest(F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, SHINGLE_WORDS))))
        return F.when(F.size(h) > 0, found).otherwise(F.array().cast("array<bigint>"))

    return _once(hashes, shingles)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two parts together."""
    return _lowest(F.concat(a, b))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of both texts that they have in common; 1 if neither has any."""
    shared = lambda both: F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)
    return _once(merged(a, b), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared(both)))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles, exact below ``SIZE``."""
    reach = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / reach)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has none."""
    common = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a)))


def as_text(a: Column) -> Column:
    """A fingerprint as 16 hex digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def next_in_order(rows: DataFrame, columns: dict[str, str], id_col: str, then: Callable[[DataFrame], DataFrame], after: dict[str, str]) -> DataFrame:
    """Gives each row values of the row with the next id, the last row those of the first.

    ``columns`` names the columns to take and what to call them. ``then`` works on the result, and ``after`` takes
    columns that it made from the next row in the same way. Rows are dealt into ranges of ids, and the first row of a
    range is also sent to the range before it, so no task sees all rows. ``id_col`` must be a number. Rows with a null id
    come first but do not follow the last. Rows with equal ids are ordered by a hash of the columns taken.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(parts)]
    found = rows.agg(F.percentile_approx(id_col, shares, 10 * parts).alias("ids"), F.min(id_col).alias("least")).first()
    heads = sorted({found.least, *(found.ids or [])} - {None})
    if not heads:
        heads = [0]
    kind = rows.schema[id_col].dataType
    bounds = F.array(*(F.lit(x).cast(kind) for x in heads))
    own = F.greatest(F.size(F.filter(bounds, lambda x: x <= F.coalesce(F.col(id_col), F.lit(heads[0])))) - 1, F.lit(0))
    sent = F.when(
        F.col(id_col).isin(heads),
        F.array(F.struct(F.col("_own").alias("part"), F.lit(False).alias("lent")),
                F.struct(F.pmod(F.col("_own") - 1, F.lit(len(heads))).alias("part"), F.lit(True).alias("lent"))),
    ).otherwise(F.array(F.struct(F.col("_own").alias("part"), F.lit(False).alias("lent"))))
    dealt = (
        rows.withColumn("_own", own).withColumn("_sent", F.explode(sent))
        .select("*", "_sent.part", "_sent.lent", F.xxhash64(*columns).alias("_tie")).drop("_own", "_sent")
    )
    order = Window.partitionBy("part").orderBy("lent", F.col(id_col).asc_nulls_first(), "_tie")
    dealt = then(dealt.withColumns({new: F.lead(old).over(order) for old, new in columns.items()}))
    dealt = dealt.withColumns({new: F.lead(old).over(order) for old, new in after.items()})
    return dealt.where(~F.col("lent")).drop("part", "lent", "_tie")
