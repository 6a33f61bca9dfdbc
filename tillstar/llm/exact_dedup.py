"""Exact duplicates by recipes of content-defined chunks.

Each text is cut where its own bytes say so, and only digests of the chunks
leave the task that read it.  Equal chunks get one identifier, and two texts
are equal exactly when their ordered lists of identifiers are; so a long text
is read once and never moved.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import frozen, map_rows

SPACES = re.compile(rb"[\x20\x09-\x0D]+")


def cuts(text: bytes, mean: int = 4096, least: int = 512) -> list[int]:
    """Ends of the chunks of ``text``: places where a hash of the last eight
    bytes is a multiple of ``mean``, at least ``least`` bytes apart."""
    ends: list[int] = []
    if len(text) > least:
        words = np.lib.stride_tricks.as_strided(np.frombuffer(text, np.uint8), (len(text) - 7, 8), (1, 1))
        hashed = np.ascontiguousarray(words).view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15)
        last = 0
        for at in (np.flatnonzero((hashed >> np.uint64(32)) % np.uint64(mean) == 0) + 8).tolist():
            if at - last >= least and at < len(text):
                ends.append(at)
                last = at
    return [*ends, len(text)]


def _recipes(batches: Iterator[dict]) -> Iterator[dict]:
    for b in batches:
        digests, chunks = [], []
        for text in b["text"]:
            text = SPACES.sub(b" ", (text or "").encode())
            digests.append(hashlib.sha256(text).hexdigest())
            start, own = 0, []
            for end in cuts(text):
                own.append(hashlib.sha256(text[start:end]).digest())
                start = end
            chunks.append(own)
        yield {"_id": b["_id"], "text_sha256": digests, "chunks": chunks}


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts, where runs of white space count as one space.

    Returns one row per row of ``docs``: the id, keep_id (smallest id of the
    group), group_size, kept (id = keep_id) and text_sha256 of the normalised
    text.  A null text is an empty one; all empty texts are one group.  Rows
    that share an id and a text are all marked alike.  A null id sorts last and
    is kept only in a group without other ids.
    """
    read = map_rows(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")), _recipes,
                    "_id long, text_sha256 string, chunks array<binary>")
    read = frozen(read).withColumn("_row", F.monotonically_increasing_id())
    chunks = read.select("_row", F.posexplode("chunks").alias("at", "digest"))
    # The identifier of a chunk is the first place that holds it: one 256-bit digest, one identifier.
    known = chunks.groupBy("digest").agg(F.min(F.struct("_row", "at")).alias("chunk_id"))
    recipes = chunks.join(known, "digest").groupBy("_row").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "chunk_id"))), lambda c: c["chunk_id"]).alias("recipe")
    )
    rows = read.select("_row", "_id", "text_sha256").join(recipes, "_row")
    groups = rows.groupBy("recipe").agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, "recipe").select(
        F.col("_id").alias(id_col), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
