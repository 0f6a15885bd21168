"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes a Spark session, the documents that the step before it kept and
the folder of tables, and returns documents with the columns they came with; the last returns
packed pieces. ``run`` writes every step's result below the shared folder, so that a lost
executor costs no more than the step it was in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import queries
from tidemark.llm.language import UNDETERMINED, identify_language, learn_prototypes
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.packing import pack, token_pieces
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.staging import stage


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without any letter go."""
    labelled = identify_language(docs.select("text", F.struct(*docs.drop("text").columns).alias("row")), learn_prototypes(docs))
    return labelled.where(F.col("lang_pred") != UNDETERMINED).select("text", "row.*").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every near-duplicate group, that with the smallest id."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that occur more than once; those with nothing left go.

    A character that a removed passage cut in two goes as well.
    """
    kept = remove_repeats(docs).where("size(spans) > 0").select("id", whole_characters(F.col("kept")).alias("rest"))
    changed = docs.select("doc_id", F.struct("*").alias("row")).join(kept, F.col("doc_id") == F.col("id"), "left")
    text = F.coalesce("rest", "row.text")
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return changed.where("rest is null or trim(rest) <> ''").select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def whole_characters(content: Column) -> Column:
    """UTF-8 bytes as text, without the bytes that are no whole character.

    Spark marks such bytes with a replacement character. Those that the text had before are spelled with an escape meanwhile.
    """
    mark, escape = "\N{REPLACEMENT CHARACTER}", "\N{SUBSTITUTE}"
    text = content.cast("string")
    for old, new in ((escape, escape + "0"), (mark, escape + "1")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.make_valid_utf8(text)
    for old, new in ((mark, ""), (escape + "1", mark), (escape + "0", escape)):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as a mix of their sources takes them."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    mixed = mix_sources(rows, queries.word_count(), queries.clean_share(), queries.rotating_shares(docs))
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token pieces and their places in sequences."""
    pieces = token_pieces(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS, end_id=0, words_apart=True)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``documents.parquet`` in ``root``."""
    docs = queries.documents(spark, root)
    for name, step in STAGES:
        docs = stage(step(spark, docs, root), name.replace(" ", "-"))
    return docs
