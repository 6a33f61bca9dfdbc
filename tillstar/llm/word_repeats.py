"""Removal of word sequences that an earlier document holds, with suffix trees.

A window of ``width`` words is repeated if the same words start anywhere in a
document with a smaller id.  Suffixes that start with a window are sorted into groups
by a prefix, and a suffix tree of each group shows which of them share a window:

1. Each window is known by its anchor, the ``prefix`` words in it whose hash is
   smallest.  Equal windows have equal anchors, and neighbours mostly share theirs, so
   one row, a region, stands for some five windows.  Anchors with more than ``group``
   regions are too large for one tree; there the prefix is the whole window.
2. Regions whose anchor occurs once are done.  Of equal regions, all but that of the
   smallest id are repeated.  Only what is left is fetched from the texts.
3. Trees are built from the top down: a node's suffixes are split by their next word,
   and nodes with one suffix are dropped.  What is left after ``width`` words are the
   deep nodes, the repeats; all their suffixes but those of the smallest id go.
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
from .tasks import map_rows, text_slices

#: Rows of several groups that are worked on together.
CHUNK = 20_000
#: Anchors that the sketch of frequent ones keeps; it finds all that have over 1 / (0.75 * COUNTED) of the regions.
COUNTED = 100_000
DOCUMENT = ["_order", "_text"]


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(words: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows of documents that stand behind each other."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    return np.flatnonzero(np.arange(len(words)) + width <= ends)


def chained(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of ``length`` words from each start on."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(length):
        out = mixed(out + words[starts + i])
    return out


def anchors(words: np.ndarray, lengths: np.ndarray, width: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Keys of the anchors, and the first and last window that each stands for."""
    starts = windows(words, lengths, width)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    grams = chained(words, np.arange(len(words) - prefix + 1), prefix)
    low = np.uint64((1 << 26) - 1)
    rank = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    least = rank[starts]
    for i in range(1, width - prefix + 1):
        np.minimum(least, rank[starts + i], out=least)
    at = (least & low).astype(np.int64)
    # Windows of one anchor follow each other; no anchor reaches into another document.
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(starts)) - 1
    return grams[at[first]], starts[first], starts[last]


def _slices(b: dict, width: int, prefix: int) -> Iterator[tuple]:
    """Words, first word and anchors of the documents of a batch, some at a time."""
    split = [(t or "").encode() for t in b["text"]]
    for start, stop in text_slices(split):
        parts = [t.split() for t in split[start:stop]]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        words = hashed([w for p in parts for w in p])
        yield slice(start, stop), words, np.cumsum(lengths) - lengths, anchors(words, lengths, width, prefix)


def large_anchors(texts: DataFrame, width: int, prefix: int, group: int) -> np.ndarray:
    """Keys of anchors with more than ``group`` regions, ``COUNTED`` at most."""
    keys = map_rows(texts.select("text"), lambda batches: (
        {"key": found[0].view(np.int64)} for b in batches for *_, found in _slices(b, width, prefix)), "key long")
    # Sketches of many tasks are merged in two steps, so that no task reads them all.
    some = keys.groupBy((F.spark_partition_id() % 200).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(key, {COUNTED})").alias("sketch"))
    estimate = F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {COUNTED}), {COUNTED // 10})")
    top = some.groupBy(F.lit("").alias("all")).agg(estimate.alias("top")).first()  # grouped, as sketches of nothing can't be combined
    return np.array([t["item"] for t in (top["top"] if top else []) if t["count"] > group], np.int64)


def regions(texts: DataFrame, width: int, prefix: int, large: np.ndarray) -> DataFrame:
    """All regions with their document and place (``width`` times the first window,
    and the number of further ones).  ``around`` is a digest of all their words.

    Where a smaller id has the same region in the same batch, the row is ``known`` to
    be repeated; such rows are spread, so that a common passage does not meet in one task.
    """
    def work(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            for part, words, before, (key, first, last) in _slices(b, width, prefix):
                key = key.view(np.int64)
                split = np.isin(key, large)
                again = np.repeat(np.arange(len(key)), np.where(split, last - first + 1, 1))
                nth = np.arange(len(again)) - np.searchsorted(again, again)
                split = split[again]
                first, last = first[again] + nth, np.where(split, first[again] + nth, last[again])
                whole = chained(words, first, width)
                around = mixed(whole + mixed(chained(words, last, width) + (last - first).astype(np.uint64)))
                key = np.where(split, whole.view(np.int64), key[again])
                doc = np.searchsorted(before, first, "right") - 1
                order, text = (np.array(b[c][part], np.int64)[doc] for c in DOCUMENT)

                same = mixed(around + key.view(np.uint64))
                by = np.lexsort((order, same))
                head = np.flatnonzero(np.diff(same[by], prepend=~same[by[:1]]))
                known = np.zeros(len(by), bool)
                known[by] = order[by] > np.repeat(order[by[head]], np.diff(np.append(head, len(by))))
                key = np.where(known, mixed(text.view(np.uint64) + first.astype(np.uint64)).view(np.int64), key)
                yield {"_order": order, "_text": text, "key": key, "around": around.view(np.int64),
                       "place": (first - before[doc]) * width + last - first, "known": known}

    return map_rows(texts.select(*DOCUMENT, "text"), work,
                    "_order long, _text long, key long, around long, place long, known boolean")


def deep_nodes(group: np.ndarray, words: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes (as indices into ``starts``) that share ``width`` words with another
    one of their group, and the node that each belongs to."""
    _, word = np.unique(words, return_inverse=True)
    _, node = np.unique(group, return_inverse=True)
    alive, base = np.arange(len(starts)), int(word.max(initial=0)) + 1
    for depth in range(width):
        _, node, size = np.unique(node * base + word[starts[alive] + depth], return_inverse=True, return_counts=True)
        shared = size[node] > 1
        alive, node = alive[shared], node[shared]
    return alive, node


def _fetched(batches: Iterator[dict], width: int) -> Iterator[dict]:
    """The words of the regions that trees must compare, and one row for each
    document with the places that are known to be repeated."""
    columns = ("key", *DOCUMENT, "words", "places")
    for b in batches:
        rows = []
        for order, doc, text, asked in zip(b["_order"], b["_text"], b["text"], b["asked"]):
            known = [a["place"] for a in asked if a["known"]]
            if known:
                rows.append((doc, order, doc, None, known))
            if len(known) < len(asked):
                words = text.encode().split()
                for a in asked:
                    if not a["known"]:
                        first, more = divmod(a["place"], width)
                        rows.append((a["key"], order, doc, b" ".join(words[first:first + more + width]), [a["place"]]))
        yield dict(zip(columns, zip(*rows)))


def _compared(batches: Iterator[dict], width: int) -> Iterator[dict]:
    """Places of repeated windows, from rows sorted by key."""
    columns = (*DOCUMENT, "places")

    def trees(rows: list[tuple]) -> dict[str, list]:
        key, order, doc, words, places = zip(*rows)
        parts = [w.split() for w in words]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        words = hashed([w for p in parts for w in p])
        starts = windows(words, lengths, width)
        before = np.cumsum(lengths) - lengths
        row = np.searchsorted(before, starts, "right") - 1
        found, node = deep_nodes(np.array(key, np.int64)[row], words, starts, width)
        order = np.array(order, np.int64)
        least = np.full(int(node.max(initial=-1)) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, node, order[row[found]])
        found = found[order[row[found]] > least[node]]
        own = row[found]
        first = np.array([p[0] // width for p in places], np.int64)[own] + starts[found] - before[own]
        return {"_order": order[own], "_text": np.array(doc, np.int64)[own], "places": (first * width)[:, None].tolist()}

    held: list[tuple] = []
    for b in batches:
        rows = list(zip(*(b[c] for c in ("key", *DOCUMENT, "words", "places"))))
        known = [(r[1], r[2], r[4]) for r in rows if r[3] is None]
        if known:
            yield dict(zip(columns, zip(*known)))
        held += [r for r in rows if r[3] is not None]
        start = 0
        for i in range(CHUNK, len(held)):
            if i - start >= CHUNK and held[i][0] != held[i - 1][0]:  # whole groups only
                yield trees(held[start:i])
                start = i
        held = held[start:]
    if held:
        yield trees(held)


def _cut(texts: pd.Series, places: pd.Series, width: int, with_text: bool) -> pd.DataFrame:
    """Texts without the windows at the given places."""
    rows = []
    for text, place in zip(texts, places):
        words = (text or "").encode().split()
        n = len(words)
        if place is not None:
            gone = np.zeros(n + 1, np.int64)
            np.add.at(gone, place // width, 1)
            np.add.at(gone, place // width + place % width + width, -1)
            words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
        kept = b" ".join(words)
        rows.append((n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "text"])


def without_earlier_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 13, prefix: int = 5,
                          group: int = 20_000, with_text: bool = False) -> DataFrame:
    """Removes from every text the words covered by a window of ``width`` words that
    also starts in a document with a smaller id.  The first document keeps its words.

    Returns the id, n_words, n_removed and kept_sha256 (kept words joined by one
    space), with ``with_text`` also the kept text.  Words are what white space (ASCII)
    separates.  A null text has no words; texts shorter than ``width`` stay whole; rows
    that share an id leave each other alone; a null id counts as greater than all.
    """
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    texts = docs.select(F.col(id_col).alias("_id"), order.alias("_order"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("_text"),
                        F.col(text_col).alias("text"))
    found = regions(texts, width, prefix, large_anchors(texts, width, prefix, group))
    equal, anchor = Window.partitionBy("key", "around"), Window.partitionBy("key")
    found = found.repartition("key").withColumn("known", F.col("known") | (F.col("_order") > F.min("_order").over(equal)))
    found = found.withColumn("alone", F.min("around").over(anchor) == F.max("around").over(anchor)).where("known or not alone")
    asked = found.groupBy(*DOCUMENT).agg(F.collect_list(
        F.struct(F.when(~F.col("known"), F.col("key")).alias("key"), "place", "known")).alias("asked"))
    # The texts are dealt by document once; fetching and cutting both read that.
    parts = map_rows(texts.join(asked, DOCUMENT), lambda b: _fetched(b, width),
                     "key long, _order long, _text long, words binary, places array<long>")
    repeated = map_rows(parts.repartition("key").sortWithinPartitions("key"), lambda b: _compared(b, width),
                        "_order long, _text long, places array<long>")
    repeated = repeated.groupBy(*DOCUMENT).agg(F.flatten(F.collect_list("places")).alias("places"))
    cut = F.pandas_udf(lambda text, places: _cut(text, places, width, with_text),
                       "n_words long, n_removed long, kept_sha256 string, text string")
    out = texts.join(repeated, DOCUMENT, "left").select(F.col("_id").alias(id_col), cut("text", "places").alias("_cut"))
    return out.select(id_col, "_cut.n_words", "_cut.n_removed", "_cut.kept_sha256", *(["_cut.text"] if with_text else []))
