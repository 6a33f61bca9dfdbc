"""Corpus preparation: from raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir), works on all that the stage before it
kept, and returns the rows that stay.  ``run`` stores each result as Parquet in the
shared folder of the session before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.exact_dedup import exact_duplicates
from tillstar.llm.near_dedup import near_duplicates
from tillstar.llm.queries import pack_table
from tillstar.llm.repeats import without_repeats
from tillstar.llm.toxicity import toxicity
from tillstar.session import scratch_path
from tillstar.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, as ids may be null or repeated.  The rows
    come from a stored table, so they have the same number each time they are read."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``docs`` without the rows in ``dropped`` and without their numbers."""
    return docs.join(dropped.select("_row"), "_row", "left_anti").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not judged toxic."""
    docs = _numbered(docs)
    return _without(docs, toxicity(docs, read_table(spark, sf_dir, "labels"), row_col="_row").where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text, the first in the table."""
    docs = _numbered(docs)
    return _without(docs, exact_duplicates(docs, id_col="_row").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the first in the table."""
    docs = _numbered(docs)
    return _without(docs, near_duplicates(docs, id_col="_row").where("not kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that other places repeat."""
    return without_repeats(docs, with_text=True).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents and their places in training sequences."""
    return pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        at = scratch_path(spark, f"corpus_{name}")
        stage(spark, docs, sf_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
