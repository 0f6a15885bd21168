"""Class-score jobs over the ``embeddings`` table (vectors read as logits)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import inference as inf
from tidemark.sources.tables import read_table

TOP_N = 5
LABEL_TOP_N = 3


def top_class_scores(spark: SparkSession, root: str) -> DataFrame:
    """Top five classes and probabilities of each embeddings vector read as logits."""
    vectors = read_table(spark, root, "embeddings")
    return inf.top_n_classes(vectors, "embedding", TOP_N, ["vec_id"])


def class_label_text(spark: SparkSession, root: str) -> DataFrame:
    """Top three classes of each vector written as 'class_k[prob], ...'."""
    vectors = read_table(spark, root, "embeddings")
    logits = F.col("embedding")
    top = inf.top_n_array(inf.softmax(logits), LABEL_TOP_N)
    return vectors.filter(inf.valid_scores(logits)).select(
        "vec_id", inf.label_classes(top).alias("labels")
    )


_SOFTMAX = """
WITH v AS (SELECT vec_id, embedding AS e FROM embeddings
           WHERE len(embedding) > 0
             AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR NOT (isfinite(x) OR isinf(x))))),
x AS (SELECT vec_id, CAST(u.val AS DOUBLE) AS val, u.idx - 1 AS class_index,
             max(CAST(u.val AS DOUBLE)) OVER (PARTITION BY vec_id, rid) AS m, rid
      FROM (SELECT vec_id, row_number() OVER () AS rid, e FROM v),
           LATERAL (SELECT unnest(e) AS val, generate_subscripts(e, 1) AS idx) u),
p AS (SELECT vec_id, rid, class_index, exp(val - m) / sum(exp(val - m)) OVER (PARTITION BY vec_id, rid) AS prob
      FROM x),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id, rid ORDER BY prob DESC, class_index) AS rank FROM p)
"""

TOP_CLASS_SCORES_SQL = _SOFTMAX + f"""
SELECT vec_id, CAST(rank AS INTEGER) AS rank, CAST(class_index AS INTEGER) AS class_index, prob
FROM r WHERE rank <= {TOP_N}
"""

CLASS_LABEL_TEXT_SQL = _SOFTMAX + f"""
SELECT vec_id, string_agg('class_' || class_index || '[' || printf('%.4f', round(prob, 4)) || ']', ', '
                          ORDER BY rank) AS labels
FROM r WHERE rank <= {LABEL_TOP_N} GROUP BY vec_id, rid
"""
