"""The operators of this subpackage applied to the tables of a folder:
``documents``, ``pages``, ``embeddings``, ``labels`` and ``conversations``,
each as ``<folder>/<name>.parquet``."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    bpe, chat, exact_dedup, main_text, near_dedup, packing, repeats, toxicity, url_filter, vector_search, word_repeats,
)

#: Verdict, host and path prefix of the url rules.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth vector."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and sums up what can be read back from them."""
    read = chat.read_windows(chat.format_windows(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join("learnt", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars",
    )


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file in ``folder``, by default $TOKENIZER_DIR.
    The driver reads it; tasks get it by broadcast."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document under the word vocabulary."""
    return bpe.encode_texts(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return pack_table(read_table(spark, folder, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    special = {t["content"]: t["id"] for t in json.loads(tokenizer_file("byte_bpe_50k.json"))["added_tokens"]}
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), special)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity.toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_text(read_table(spark, folder, "pages"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occur elsewhere."""
    return repeats.without_repeats(read_table(spark, folder, "documents"))


def remove_earlier_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word windows that an earlier one holds."""
    return word_repeats.without_earlier_words(read_table(spark, folder, "documents"))
