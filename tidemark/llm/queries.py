"""The corpus operators applied to a folder of tables with production settings.

Each function takes a Spark session and a folder with ``documents.parquet`` or
``pages.parquet`` and returns one row per document, piece or page. Tokenizer files are looked
up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.fingerprints import as_text, fingerprint, next_in_order, resemblance
from tidemark.llm.host_rules import judge_hosts, measure_texts
from tidemark.llm.language import identify_language, learn_prototypes
from tidemark.llm.language_model import score_texts
from tidemark.llm.licenses import find_licenses, license_texts
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_dedup import near_duplicates
from tidemark.llm.packing import pack, token_pieces
from tidemark.llm.phrases import mine_phrases
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.staging import stage
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.url_rules import UrlRule, judge_urls
from tidemark.session import run_dir

SEQUENCE_TOKENS = 2048

# Short notices under which texts and code are commonly published.
LICENSE_NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "mit": "Released under the MIT License.",
}

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file() -> str:
    """A tokenizer that lower-cases, drops white space and splits words from punctuation."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def word_count(text: str = "text") -> F.Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def line_count(text: str = "text") -> F.Column:
    """Lines with a word; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D][^\n]*")), F.lit(0))


def mark_count(text: str = "text") -> F.Column:
    """Digits and symbols that prose has few of."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[0-9#*$%&|<>]")), F.lit(0))


def clean_share(text: str = "text") -> F.Column:
    """Words against words and marks: 1 for plain prose, near 0 for symbol noise."""
    return (word_count(text) + 1) / (word_count(text) + mark_count(text) + 1)


def rotating_shares(docs: DataFrame) -> DataFrame:
    """Shares 1, 2, 3, 1, ... for the sources by name, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return docs.select("source").distinct().select("source", ((F.row_number().over(order) - 1) % 3 + 1).alias("share"))


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document, whether it fails the base rules, and whether it is kept after its host's verdict.

    Hosts are judged by the base rules, too short and repetitive, and also by their documents' symbols and duplicate lines.
    """
    counts = measure_texts(documents(spark, root).select("doc_id", "source", line_count().alias("n_lines"), "text"))
    rules = {
        "too_short": F.col("n_words") < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "noisy": 100 * F.col("n_symbols") > 20 * F.col("word_chars"),
        "same_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
    }
    judged = judge_hosts(stage(counts.withColumns(rules), "text-counts"), list(rules))
    failed = F.col("too_short") | F.col("repetitive")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("host_rejected")).alias("kept"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes whose size equals the corpus."""
    docs = documents(spark, root).select("doc_id", "text", "source")
    mixed = mix_sources(docs, word_count(), clean_share(), rotating_shares(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"), URL_RULES).drop("url")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces with their place in packed sequences."""
    pieces = token_pieces(documents(spark, root), tokenizer_file(), SEQUENCE_TOKENS, end_id=0, words_apart=True)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files and returns place, length and checksum of each as read back."""
    path = run_dir(spark, "token-files")
    write_token_files(documents(spark, root), path, tokenizer_file(), end_id=1, words_apart=True)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the four fifths of the labelled documents that are not held out."""
    docs = documents(spark, root).select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
    )
    prototypes = learn_prototypes(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), prototypes).drop("text")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document on shingles of two words."""
    return near_duplicates(documents(spark, root), shingle_words=2, similarity=0.8).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document goes when all repeated passages of 200 bytes are removed."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return remove_repeats(documents(spark, root)).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.col("digest").alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices, headers and full texts that documents contain."""
    return find_licenses(documents(spark, root), LICENSE_NOTICES | license_texts()).withColumnRenamed("id", "doc_id")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them, beside that of its word frequencies."""
    docs, held_out = documents(spark, root), F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(docs, ~held_out).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language."""
    return mine_phrases(documents(spark, root))


def fingerprint_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of the document with its last quarter replaced by the start of the next one."""
    def compare(rows: DataFrame) -> DataFrame:
        quarter = F.floor(F.col("n_chars") / 4).cast("int")
        start = F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - quarter).cast("int"))
        edited = F.concat(start, F.substring(F.col("next_text"), F.lit(1), quarter))
        return rows.withColumn("edited", F.coalesce(edited, F.lit(""))).select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("text")).alias("own"),
            fingerprint(F.col("edited")).alias("changed"), "part", "lent", "_tie")

    rows = documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    found = next_in_order(rows, {"text": "next_text"}, "doc_id", compare, {"own": "following"})
    return found.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"), resemblance(F.col("own"), F.col("following")).alias("near_next"),
    )
