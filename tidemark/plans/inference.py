"""Applying models to rows, and reading class scores.

Class scores are handled with Spark's higher-order functions (softmax, top-n,
labels), so they stay in the JVM. Models run in Python workers through
``mapInArrow``: each task builds the model once from a picklable factory and
feeds it fixed-size batches, so results do not depend on how Spark cuts
partitions. A batch that raises is retried row by row; a row that still fails
gets null outputs and its error text, and the job goes on.

Partition counts bound the concurrency of model calls: a model that is
expensive to load or rate-limited is given fewer, larger partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from tidemark.functions import fixed_decimals
from tidemark.session import ship_library

ModelFactory = Callable[[], Callable]


# ---------------------------------------------------------------- class scores


def softmax(logits: Column) -> Column:
    """Probabilities from logits; the maximum is subtracted first for stability.

    One ``aggregate`` carries the maximum and the running sum in its
    accumulator, so the inner lambdas read lambda variables instead of
    re-evaluating the maximum and the sum for every element.
    """
    x = F.transform(logits, lambda v: v.cast("double"))
    start = F.struct(F.array_max(x).alias("m"), F.lit(0.0).alias("s"))
    return F.aggregate(
        x,
        start,
        lambda acc, v: F.struct(acc["m"].alias("m"), (acc["s"] + F.exp(v - acc["m"])).alias("s")),
        lambda acc: F.transform(x, lambda v: F.exp(v - acc["m"]) / acc["s"]),
    )


def valid_scores(logits: Column) -> Column:
    """Non-empty and free of nulls and NaN."""
    return (F.size(logits) > 0) & ~F.exists(logits, lambda v: v.isNull() | F.isnan(v))


def top_n_array(probs: Column, n: int) -> Column:
    """The ``n`` likeliest classes as structs (class_index, prob), most likely first.

    Equal probabilities go to the lower class index.
    """
    keyed = F.transform(
        probs,
        lambda p, i: F.struct((-p).alias("neg"), i.alias("class_index"), p.alias("prob")),
    )
    top = F.slice(F.sort_array(keyed), 1, n)
    return F.transform(
        top, lambda s: F.struct(s["class_index"].alias("class_index"), s["prob"].alias("prob"))
    )


def top_n_classes(df: DataFrame, logits_col: str, n: int, keep: Sequence[str]) -> DataFrame:
    """Per row, ``min(n, length)`` rows (rank, class_index, prob) of its likeliest classes.

    Rows whose scores are null, empty or hold a null or NaN give no rows.
    """
    scored = df.filter(valid_scores(F.col(logits_col))).select(
        *keep, top_n_array(softmax(F.col(logits_col)), n).alias("_top")
    )
    return scored.select(*keep, F.posexplode("_top").alias("_pos", "_c")).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_c.class_index").cast("int").alias("class_index"),
        F.col("_c.prob").alias("prob"),
    )


def class_name(index: Column, prefix: str = "class_") -> Column:
    """Class names by rule: class k is ``prefix`` followed by k."""
    return F.concat(F.lit(prefix), index.cast("string"))


def label_classes(top: Column, names: Callable[[Column], Column] = class_name, with_probs: bool = True) -> Column:
    """'label[prob], label[prob]' from an array of (class_index, prob), 4 decimals.

    Without probabilities the names alone are joined.
    """
    if with_probs:
        text = F.transform(
            top,
            lambda s: F.concat(names(s["class_index"]), F.lit("["), fixed_decimals(s["prob"], 4), F.lit("]")),
        )
    else:
        text = F.transform(top, lambda s: names(s["class_index"]))
    return F.array_join(text, ", ")


# ---------------------------------------------------------------- model calls


def _batched(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Re-cuts Arrow batches into tables of exactly ``size`` rows (the last smaller).

    Only slices leave here, so no more than ``size`` rows become Python objects at a time.
    """
    pending = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if pending is not None:
            rows = pa.concat_tables([pending, rows])
        whole = len(rows) - len(rows) % size
        for start in range(0, whole, size):
            yield rows.slice(start, size)
        pending = rows.slice(whole) if whole < len(rows) else None
    if pending is not None:
        yield pending


def _call(model: Callable, inputs: list, **kwargs) -> tuple[list, list]:
    """Model outputs for a batch; a failing batch is retried one input at a time."""
    try:
        out = list(model(inputs, **kwargs))
        if len(out) != len(inputs):
            raise ValueError(f"model returned {len(out)} outputs for {len(inputs)} inputs")
        return out, [None] * len(inputs)
    except Exception:
        outs, errs = [], []
        for x in inputs:
            try:
                outs.append(list(model([x], **kwargs))[0])
                errs.append(None)
            except Exception as e:
                outs.append(None)
                errs.append(repr(e))
        return outs, errs


def _map_model(
    df: DataFrame,
    input_col: str,
    to_input: Callable[[object], object],
    from_output: Callable[[list], dict[str, pa.Array]],
    out_fields: list[StructField],
    factory: ModelFactory,
    batch_size: int,
    **kwargs,
) -> DataFrame:
    """Adds the model's output columns (and ``error``) to each row of ``df``.

    The other columns pass through as Arrow data.
    """
    in_schema = df.schema
    taken = {f.name.lower() for f in in_schema.fields}
    added = [f for f in out_fields if f.name.lower() not in taken]
    schema = StructType([*in_schema.fields, *added])
    if "error" not in taken:
        schema = schema.add("error", StringType())
    position = df.columns.index(input_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = factory()
        for rows in _batched(batches, batch_size):
            outs, errs = _call(model, [to_input(v) for v in rows.column(position).to_pylist()], **kwargs)
            cols = from_output(outs)
            for f in added:
                rows = rows.append_column(f.name, cols[f.name])
            if "error" not in taken:
                rows = rows.append_column("error", pa.array(errs, pa.string()))
            yield from rows.combine_chunks().to_batches()

    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def enrich_text(
    df: DataFrame,
    field: str,
    factory: ModelFactory,
    max_chars: int | None = None,
    batch_size: int = 32,
) -> DataFrame:
    """Runs a text classifier on ``field`` and adds its ``label`` and ``score``.

    A missing text becomes ''. Texts go to the model whole; a model truncates
    to its own input limit, as a tokenizer does. ``max_chars`` cuts texts
    before the call when a model cannot. If an output name collides with an
    input column, the input wins.
    """
    fields = [StructField("label", StringType()), StructField("score", FloatType())]

    def to_input(text: object) -> str:
        return "" if text is None else str(text)[:max_chars]

    def from_output(outs: list) -> dict:
        return {
            "label": pa.array([o["label"] if o else None for o in outs], pa.string()),
            "score": pa.array([float(o["score"]) if o else None for o in outs], pa.float32()),
        }

    return _map_model(df, field, to_input, from_output, fields, factory, batch_size)


def complete_chats(
    df: DataFrame,
    messages_col: str,
    factory: ModelFactory,
    max_tokens: int = 256,
    batch_size: int = 8,
) -> DataFrame:
    """One ``reply`` per chat (an array of {role, content}), at most ``max_tokens`` new tokens."""

    def to_input(messages: list[dict] | None) -> list[dict]:
        return [{"role": m["role"], "content": m["content"] or ""} for m in messages or []]

    def from_output(outs: list) -> dict:
        return {"reply": pa.array(outs, pa.string())}

    return _map_model(
        df, messages_col, to_input, from_output, [StructField("reply", StringType())], factory, batch_size,
        max_tokens=max_tokens,
    )


def as_chat(prompt: Column, role: str = "user") -> Column:
    """A prompt as a one-message chat."""
    return F.array(F.struct(F.lit(role).alias("role"), prompt.alias("content")))


def complete_prompts(
    df: DataFrame, prompt_col: str, factory: ModelFactory, max_tokens: int = 256
) -> DataFrame:
    """One ``reply`` per prompt row."""
    chats = df.withColumn("_chat", as_chat(F.col(prompt_col)))
    return complete_chats(chats, "_chat", factory, max_tokens).drop("_chat")


def score_images(
    files: DataFrame,
    factory: ModelFactory,
    batch_size: int = 50,
    content_col: str = "content",
) -> DataFrame:
    """Class probabilities for each image file, in batches of ``batch_size``.

    The model takes a list of encoded images (bytes) and returns one
    probability vector per image; decoding and preprocessing are the model's.
    """
    fields = [StructField("probs", ArrayType(FloatType()))]

    def to_input(content: bytes | None) -> bytes:
        return content or b""

    def from_output(outs: list) -> dict:
        probs = [None if o is None else np.asarray(o, dtype="float32") for o in outs]
        return {"probs": pa.array(probs, pa.list_(pa.float32()))}

    return _map_model(files, content_col, to_input, from_output, fields, factory, batch_size)
