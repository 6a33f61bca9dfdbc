"""Removal of repeated passages, byte-exact, with suffix arrays.

A passage is a string of ``width`` bytes that starts anywhere else as well.
Every such string contains an anchor, the place where a hash of its next bytes
is smallest, and equal strings have equal anchors.  So strings are only compared
where their anchors agree, in three steps:

1. Each document is scanned for anchors.  An anchor's surroundings, the strings
   that it stands for, are known by a digest; where the same surroundings occur
   twice, all their strings are repeated.
2. Surroundings that only share the anchor are fetched.  Suffix arrays of what
   follows and what precedes the anchors tell how far they agree, and so which
   of their strings occur again.
3. The documents lose every byte that a repeated string covers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .near_dedup import mixed
from .suffixes import sorted_rows
from .tasks import frozen, map_rows

#: Bytes from an anchor on by which it is known.
KEY = 48
#: Surroundings that are sorted in one suffix array, unless one anchor has more.
CHUNK = 4000
DOCUMENT = ["_id", "_text"]
CUT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"


def anchors(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text with the first and last start of the strings that each
    stands for, and a hash of the bytes from the anchor on."""
    starts = len(text) - width + 1
    if starts < 1:
        return (np.empty(0, np.int64),) * 4
    data = np.frombuffer(text, np.uint8)
    words = np.lib.stride_tricks.as_strided(data, (len(text) - 7, 8), (1, 1))
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    order = (words * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000)
    least = order[:len(text) - KEY + 1] | np.arange(len(text) - KEY + 1, dtype=np.uint64)
    span, reach = width - KEY + 1, 1
    while reach * 2 <= span:  # the smallest of 2, 4, 8 ... neighbours
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:starts], least[span - reach:span - reach + starts])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], starts) - 1
    at = at[first]
    key = np.zeros(len(at), np.uint64)
    for i in range(0, KEY, 8):
        key = mixed(key + words[at + i])
    return at, first, last, key


def scan(texts: DataFrame, width: int) -> DataFrame:
    """All anchors: their key, a digest of their surroundings, and their place.

    Of equal surroundings in one batch, the first row stands for all ``n`` and
    has ``spread`` 0.  The others are known to be repeated; their ``spread`` is
    distinct, so that a passage which is everywhere does not meet in one task.
    """
    def work(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            rows = {c: [] for c in ("key", "around", "_id", "_text", "at", "first", "last")}
            for doc, digest, text in zip(b["_id"], b["_text"], b["text"]):
                text = (text or "").encode()
                at, first, last, key = anchors(text, width)
                rows["key"].append(key.view(np.int64))
                rows["around"].append(np.fromiter(
                    (xxhash.xxh3_64_intdigest(text[i:j + width], k - i) for i, j, k in zip(first.tolist(), last.tolist(), at.tolist())),
                    np.uint64, len(at)).view(np.int64))
                for c, v in (("_id", doc), ("_text", digest)):
                    rows[c].append(np.full(len(at), v, np.int64))
                for c, v in (("at", at), ("first", first), ("last", last)):
                    rows[c].append(v.astype(np.int32))
            if not rows["key"]:
                continue
            rows = {c: np.concatenate(v) for c, v in rows.items()}
            _, head, count = np.unique(rows["key"] ^ mixed(rows["around"].view(np.uint64)).view(np.int64),
                                       return_index=True, return_counts=True)
            n, spread = np.full(len(rows["key"]), 2), np.arange(1, len(rows["key"]) + 1)
            n[head], spread[head] = count, 0
            yield rows | {"n": n.astype(np.int32), "spread": spread.astype(np.int32)}

    return map_rows(texts, work, "key long, around long, _id long, _text long, at int, first int, last int, n int, spread int")


def repeated_starts(at: np.ndarray, first: np.ndarray, last: np.ndarray, parts: list[bytes], width: int) -> np.ndarray:
    """For surroundings ``parts`` of anchors (with ``first`` and ``last`` start
    of their strings), a table that tells for each (row, distance of the start
    from the anchor) whether that string occurs in another row too."""
    n, longest = len(at), width - KEY + 1
    after, before = np.zeros((n, width), np.uint8), np.zeros((n, longest), np.uint8)
    for row, (part, ahead) in enumerate(zip(parts, (at - first).tolist())):
        data = np.frombuffer(part, np.uint8)
        after[row, :len(data) - ahead] = data[ahead:ahead + width]
        before[row, :ahead] = data[:ahead][::-1]
    sides = []
    for rows in (after, before):
        order, shared = sorted_rows(rows)
        sides.append((order, shared))
    out = np.zeros((n, longest), bool)
    label = [np.empty(n, np.int64), np.empty(n, np.int64)]
    for distance in range(int((at - first).max(initial=0)) + 1):
        here = np.flatnonzero((at - first >= distance) & (at - last <= distance))
        if len(here) < 2:
            continue
        for own, (order, shared), length in zip(label, sides, (width - distance, distance)):
            own[order] = np.cumsum(shared < length)  # rows that agree on so many bytes
        both = label[0][here] * (n + 1) + label[1][here]
        _, which, count = np.unique(both, return_inverse=True, return_counts=True)
        out[here, distance] = count[which] > 1
    return out


def compared(around: DataFrame, width: int) -> DataFrame:
    """Runs of repeated starts (_id, _text, first, last) in the surroundings
    that occur once, from ``around`` (key, part, lone and their place)."""
    met = around.repartition("key").sortWithinPartitions("key")

    def runs(held: dict[str, list]) -> dict[str, np.ndarray]:
        at, first, last = (np.array(held[c], np.int64) for c in ("at", "first", "last"))
        found = repeated_starts(at, first, last, held["part"], width)
        found &= np.array(held["lone"], bool)[:, None]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, near = np.nonzero(edges == 1)
        _, far = np.nonzero(edges == -1)
        return {"_id": np.array(held["_id"], np.int64)[row], "_text": np.array(held["_text"], np.int64)[row],
                "first": (at[row] - far + 1).astype(np.int32), "last": (at[row] - near).astype(np.int32)}

    def work(batches: Iterator[dict]) -> Iterator[dict]:
        held: dict[str, list] = {}
        for b in batches:
            held = {c: held.get(c, []) + v for c, v in b.items()}
            keys = np.array(held["key"], np.int64)
            edges = np.flatnonzero(np.diff(keys)) + 1
            start = 0
            while len(more := edges[edges >= start + CHUNK]):  # whole keys only
                end = int(more[0])
                yield runs({c: v[start:end] for c, v in held.items()})
                start = end
            held = {c: v[start:] for c, v in held.items()}
        if held and held["key"]:
            yield runs(held)

    return map_rows(met.select("key", *DOCUMENT, "at", "first", "last", "lone", "part"), work,
                    "_id long, _text long, first int, last int")


def _cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series, width: int, with_text: bool) -> pd.DataFrame:
    """Texts without the strings that start in the given runs."""
    rows = []
    for text, first, last in zip(texts, firsts, lasts):
        text = (text or "").encode()
        kept, end, spans = [], 0, 0
        if first is not None:
            for start, stop in sorted(zip(first.tolist(), (last + width).tolist())):
                if start > end or not spans:
                    kept.append(text[end:start])
                    spans += 1
                end = max(end, stop)
        kept = b"".join([*kept, text[end:]])
        rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(),
                     kept.decode(errors="ignore") if with_text else None))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 200,
                    with_text: bool = False) -> DataFrame:
    """Removes from every text the bytes (UTF-8) that repeated strings of
    ``width`` bytes cover.  All copies go, the first one too.

    Returns one row per row of ``docs``: the id, n_bytes, n_removed, n_spans
    (runs of removed bytes) and kept_sha256.  ``with_text`` returns the rows of
    ``docs`` instead, with the kept text, where characters that lost some of their
    bytes are left out.  A null text is an empty one;
    shorter texts than ``width`` stay whole; a repeated row counts as a copy.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # Rows are told apart by id and text, so null or repeated ids do no harm.
    keyed = texts.select(F.coalesce("_id", F.lit(-1)).alias("_id"), F.xxhash64("_id", "text").alias("_text"), "text")
    per_key, per_around = Window.partitionBy("key", "spread"), Window.partitionBy("key", "spread", "around")
    found = scan(keyed, width).repartition("key", "spread").select(
        "*", F.sum("n").over(per_around).alias("same"), F.row_number().over(per_around.orderBy(*DOCUMENT, "at")).alias("nth"))
    found = frozen(found.withColumn("all", F.sum("n").over(per_key)).where(F.col("all") > 1).drop("around", "n", "spread"))
    asked = found.where((F.col("all") > F.col("same")) & (F.col("nth") == 1)).groupBy(*DOCUMENT).agg(
        F.collect_list(F.struct("key", "at", "first", "last", (F.col("same") == 1).alias("lone"))).alias("asked"))

    def fetch(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            rows = []
            for doc, digest, text, places in zip(b["_id"], b["_text"], b["text"], b["asked"]):
                text = text.encode()
                rows += [(p["key"], doc, digest, p["at"], p["first"], p["last"], p["lone"], text[p["first"]:p["last"] + width]) for p in places]
            yield dict(zip(("key", "_id", "_text", "at", "first", "last", "lone", "part"), map(list, zip(*rows))))

    parts = map_rows(keyed.join(asked, DOCUMENT).dropDuplicates(DOCUMENT), fetch,
                     "key long, _id long, _text long, at int, first int, last int, lone boolean, part binary")
    runs = compared(parts, width).unionByName(found.where("same > 1").select(*DOCUMENT, "first", "last"))
    runs = runs.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    cut = F.pandas_udf(lambda text, first, last: _cut(text, first, last, width, with_text), CUT)
    side = lambda name: F.transform("runs", lambda r: r[name])
    rows = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(id_col), F.lit(-1)).alias("_id"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("_text"))
    rows = rows.join(runs, DOCUMENT, "left")
    field = F.col("_row").getField
    rows = rows.select("_row", cut(field(text_col), side("first"), side("last")).alias("_cut"))
    if with_text:
        return rows.select(*[(F.col("_cut.text") if c == text_col else field(c)).alias(c) for c in docs.columns])
    return rows.select(field(id_col).alias(id_col), "_cut.n_bytes", "_cut.n_removed", "_cut.n_spans", "_cut.kept_sha256")
