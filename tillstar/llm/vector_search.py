"""Exact nearest vectors by integer inner product, term at a time.

Vectors are quantised to whole numbers and packed into blocks.  Every block
of queries meets every block of candidates; there each dimension is a posting
list of its non-zero weights, which all queries that use the dimension
scatter into a dense array of scores.  Each pair of blocks keeps the best
``k`` of every query, and a merge ranks them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tasks import map_rows

PAIRS = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """vec_id and ``q`` = floor(scale * x) of every component as long.  Rows
    with a null id or vector, or with a null, NaN or infinite component, are
    left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("q")
    )


def _blocks(vectors: DataFrame, size: int, out: str) -> DataFrame:
    """Packs vectors into rows of up to ``size``: ids and one flat array."""
    def pack(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            for i in range(0, len(b["vec_id"]), size):
                rows = b["q"][i:i + size]
                yield {
                    f"{out}_ids": [np.array(b["vec_id"][i:i + size], np.int64).tobytes()],
                    f"{out}_lengths": [np.array([len(r) for r in rows], np.int64).tobytes()],
                    f"{out}_values": [np.array([v for r in rows for v in r], np.int64).tobytes()],
                }

    return map_rows(vectors, pack, f"{out}_ids binary, {out}_lengths binary, {out}_values binary")


def _matrix(lengths: bytes, values: bytes, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    n, flat = np.frombuffer(lengths, np.int64), np.frombuffer(values, np.int64)
    out = np.zeros((len(n), width), np.int64)
    out[np.arange(width) < n[:, None]] = flat
    return out


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all queries (rows) against all candidates (columns)."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.int32 if bound < 2**31 else np.int64
    scores = np.zeros((len(queries), len(candidates)), kind)
    queries, terms = queries.astype(kind), np.ascontiguousarray(candidates.T.astype(kind))
    for term, weights in enumerate(terms):
        posting = np.flatnonzero(weights)
        users = np.flatnonzero(queries[:, term])
        dense = len(posting) * 2 > len(weights)
        for row in users:
            if dense:
                scores[row] += queries[row, term] * weights
            else:
                scores[row, posting] += queries[row, term] * weights[posting]
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; equal ones by smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
          query_block: int = 512, block: int = 4096) -> DataFrame:
    """The ``k`` best partners of every vector for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id.  A vector is no partner of itself; rows repeated under one
    id count once.  See ``quantised`` for vectors that take no part.
    Vectors of unequal length meet on their common dimensions.
    """
    rows = quantised(vectors, scale).dropDuplicates(["vec_id"])
    asked = _blocks(rows.where(is_query), query_block, "query")
    there = _blocks(rows, block, "there")

    def search(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            for i in range(len(b["query_ids"])):
                q_ids, ids = (np.frombuffer(b[c][i], np.int64) for c in ("query_ids", "there_ids"))
                width = max(np.frombuffer(b[c][i], np.int64).max(initial=0) for c in ("query_lengths", "there_lengths"))
                scores = accumulate(_matrix(b["query_lengths"][i], b["query_values"][i], width),
                                    _matrix(b["there_lengths"][i], b["there_values"][i], width))
                out = {"query_id": [], "vec_id": [], "score": []}
                for own, line in zip(q_ids, scores):
                    at = best(line, ids, k + 1)
                    at = at[ids[at] != own][:k]
                    out["query_id"].append(np.full(len(at), own))
                    out["vec_id"].append(ids[at])
                    out["score"].append(line[at].astype(np.int64))
                yield {c: np.concatenate(v) for c, v in out.items()}

    pairs = map_rows(there.repartition(there.sparkSession.sparkContext.defaultParallelism).crossJoin(asked), search, PAIRS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
