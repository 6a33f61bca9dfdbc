"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Documents are tokenised and cut into pieces of at most ``capacity`` tokens.
The pieces are range-sorted by length.  Packing then proceeds in supersteps over
classes of equal length and equal gap, of which there are at most ``capacity``
each: a sweep gives every length class its successor among the gaps (the
smallest that fits), the first pieces by rank take the gaps where there are
too few, the gaps shrink, and the rest goes on to the next sweep or opens new
sequences.  Because whole ranges of ranks are matched at once, the plan stays
small at any corpus size, and the pieces find their places by rank in parallel.
"""

from __future__ import annotations

import base64
import heapq
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_global_rank
from .tasks import frozen, map_rows, share

#: How the vocabulary's tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Only tells where white space of several characters ends; without any, the split is the same and faster.
LOOK_AHEAD = r"|\s+(?!\S)"
LONG_SPACE = re.compile(r"\s\s")


class ByteBpe:
    """Ids of texts as packed little-endian numbers, from a file of merge ranks."""

    def __init__(self, ranks: bytes, special: dict[str, int]):
        self.ranks, self.special = ranks, special
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.coder, self.simple = (tiktoken.Encoding("words", pat_str=split, mergeable_ranks=table, special_tokens=special)
                                   for split in (SPLIT, SPLIT.replace(LOOK_AHEAD, "")))

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.special)

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self.special):
            ids = self.coder.encode(text, allowed_special="all")
        else:
            ids = (self.coder if LONG_SPACE.search(text) else self.simple).encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces; only the first may be short."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def token_pieces(docs: DataFrame, coder: ByteBpe, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every document, its ids followed by ``end_id``."""
    shared = share(docs, coder)  # a file of fixed size
    end = np.array([end_id], "<u4").tobytes()

    def work(batches: Iterator[dict]) -> Iterator[dict]:
        coder = shared()
        for b in batches:
            rows = []
            for doc, text in zip(b["_id"], b["text"]):
                ids = memoryview(coder.encode(text or "") + end)
                rows += [(doc, i, at, n, zlib.crc32(ids[4 * at:4 * (at + n)]))
                         for i, (at, n) in enumerate(cut(len(ids) // 4, capacity))]
            yield dict(zip(("_id", "piece", "start", "length", "ids_crc32"), map(list, zip(*rows)))) if rows else {
                c: [] for c in ("_id", "piece", "start", "length", "ids_crc32")}

    return map_rows(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")), work,
                    "_id long, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for ``counts`` pieces of each length, as ranges of ranks.

    Ranks number the pieces from 0, longest first.  Each entry (rank, count,
    sequence, offset) places ``count`` pieces from ``rank`` on into as many
    sequences from ``sequence`` on, at ``offset``.
    """
    out: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> ranges of sequences (first, count)
    sizes: list[int] = []
    rank = opened = 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap:
            if gap not in gaps:
                insort(sizes, gap)
                gaps[gap] = []
            heapq.heappush(gaps[gap], (first, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):  # no gap fits: as many new sequences as the rest fills
                n = -(-left // (capacity // length))
                leave(capacity, opened, n)
                opened += n
                continue
            gap = sizes[at]
            first, n = heapq.heappop(gaps[gap])
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            taken = min(left, n)
            out.append((rank, taken, first, capacity - gap))
            leave(gap - length, first, taken)
            if taken < n:
                leave(gap, first + taken, n - taken)
            rank, left = rank + taken, left - taken
    return out


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to ``pieces`` (with _id, piece, length)."""
    ranked = frozen(with_global_rank(pieces.withColumn("_tie", F.xxhash64("_id", "piece", "ids_crc32")),
                                     [F.desc("length"), F.col("_id"), F.col("piece"), F.col("_tie")], "_rank"))
    # At most one row for each length up to the capacity reaches the driver.
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    places = np.array(plan(counts, capacity), np.int64).reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    def work(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            rank = np.array(b.pop("_rank"), np.int64) - 1
            place = shared.value[np.searchsorted(shared.value[:, 0], rank, "right") - 1]
            yield b | {"sequence_id": place[:, 2] + rank - place[:, 0], "offset": place[:, 3]}

    return map_rows(ranked.drop("_tie"), work, "_id long, piece int, start long, length long, ids_crc32 long, "
                                               "sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks: bytes, special: dict[str, int], end_id: int = 2, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packs all of ``docs`` into sequences of ``capacity`` tokens.

    Returns one row per piece: the id, piece (from 0), start, length,
    ids_crc32, sequence_id and offset.  A null or empty text is the end token
    alone; only documents longer than a sequence are cut; rows that share an
    id are packed each for itself; an empty table gives no rows.
    """
    pieces = token_pieces(docs, ByteBpe(ranks, special), end_id, capacity, id_col, text_col)
    return pack(pieces, capacity).withColumnRenamed("_id", id_col)
