"""Near duplicates by HyperMinHash sketches.

A document is the set of its distinct word shingles.  A sketch spreads the
hashed shingles over buckets and keeps the smallest hash of each in 16 bits: the
number of leading zeros and the next ten bits.  Documents that agree on a band
of registers are candidates.  Their similarity is estimated from the registers,
corrected for chance collisions, and links are confirmed on the full sets.

A group of thousands of near copies is not compared pair by pair.  Every band
first compares its documents with one centre, the document that is most like
all others; only documents left outside the centre's component are then
compared with the rest, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tasks import frozen, map_rows

BUCKETS, ROWS, MANTISSA = 128, 4, 10
#: Two different minima share leading zeros and mantissa about this often.
COLLISION = 1 / (3 * 2**MANTISSA)
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of recent words."""

    MOST = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str, words_per_shingle: int, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``text``; A-Z are lower-cased
    and words end at ASCII white space.  A shorter text is one shingle."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = min(words_per_shingle, len(words))
    if not n:
        return hashes
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = mixed(out + hashes[i:len(words) - n + 1 + i])
    return np.unique(out)


def probes() -> np.ndarray:
    """For each bucket, the order in which it looks for a value if it is empty."""
    return np.argsort(mixed(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1)


def registers(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of sorted hashes."""
    bucket = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    # As a float, a number is its exponent (leading zeros) and its mantissa.
    bits = ((hashes[first] << np.uint64(7)) | np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
    out, full = np.zeros(BUCKETS, np.uint16), np.zeros(BUCKETS, bool)
    out[bucket[first]], full[bucket[first]] = bits & np.uint64(0xFFFF), True
    return out if full.all() else out[np.where(full, np.arange(BUCKETS), order[np.arange(BUCKETS), full[order].argmax(1)])]


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from sketches, corrected for chance collisions."""
    return ((a == b).mean(-1) - COLLISION) / (1 - COLLISION)


def sketches(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    def work(batches: Iterator[dict]) -> Iterator[dict]:
        known, order = WordHashes(), probes()
        for b in batches:
            sets = [shingles(t or "", words_per_shingle, known) for t in b["text"]]
            yield {"_id": b["_id"], "n_shingles": [len(s) for s in sets],
                   "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                   "sketch": [registers(s, order).tobytes() if len(s) else None for s in sets]}

    return map_rows(docs, work, "_id long, n_shingles long, set_key binary, sketch binary")


def keys_of(bands: np.ndarray) -> np.ndarray:
    """Keys of the bands (four registers in 64 bits) of some documents."""
    return mixed(bands + np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * MIX).view(np.int64)


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def band_keys(sketched: DataFrame) -> DataFrame:
    """One row (key, _id) for each band of each document."""
    def work(batches: Iterator[dict]) -> Iterator[dict]:
        for b in batches:
            keys = keys_of(np.frombuffer(b"".join(b["sketch"]), np.uint64).reshape(len(b["_id"]), -1))
            yield {"key": keys.ravel(), "_id": np.repeat(np.array(b["_id"], np.int64), BUCKETS // ROWS)}

    return map_rows(sketched.select("_id", "sketch"), work, "key long, _id long")


def likely(pairs: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose estimated similarity reaches ``least``."""
    both = pairs.join(sketched.select(F.col("_id").alias("a"), F.col("sketch").alias("x")), "a").join(
        sketched.select(F.col("_id").alias("b"), F.col("sketch").alias("y")), "b")

    def work(batches: Iterator[dict]) -> Iterator[dict]:
        for p in batches:
            x, y = (np.frombuffer(b"".join(p[c]), np.uint16).reshape(-1, BUCKETS) for c in "xy")
            near = estimate(x, y) >= least
            yield {c: np.array(p[c], np.int64)[near] for c in "ab"}

    return map_rows(both.select("a", "b", "x", "y"), work, "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    both = pairs.join(sets.select(F.col("_id").alias("a"), F.col("items").alias("x")), "a").join(
        sets.select(F.col("_id").alias("b"), F.col("items").alias("y")), "b")

    def work(batches: Iterator[dict]) -> Iterator[dict]:
        for p in batches:
            linked = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(p["x"], p["y"])]
            yield {c: np.array(p[c], np.int64)[np.array(linked, bool)] for c in "ab"}

    return map_rows(both.select("a", "b", "x", "y"), work, "a long, b long")


def groups_of(batches: Iterator[dict], keys: int) -> Iterator[list[tuple]]:
    """Rows of sorted batches, gathered by their first ``keys`` columns."""
    held: list[tuple] = []
    for b in batches:
        for row in zip(*b.values()):
            if held and row[:keys] != held[0][:keys]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


GROUP = "key long, i int, j int, asks boolean, outer boolean, _id long, component long"


def band_of(key: int, sketch: np.ndarray) -> int:
    """The band for which all rows of ``sketch`` have the key ``key``."""
    return int(np.argmax(keys_of(sketch[:1].view(np.uint64))[0] == key))


def partners(q: int, found: np.ndarray, sketch: np.ndarray, band: int, least: float) -> np.ndarray:
    """Those rows of ``found`` that are likely near ``q`` and share no band
    before ``band`` with it, so that each pair is looked at once."""
    found = found[estimate(sketch[found], sketch[q]) >= least]
    bands = sketch.view(np.uint64)
    return found[(bands[found] == bands[q]).argmax(1) == band] if len(found) else found


def outsiders(members: DataFrame, sketched: DataFrame, least: float, block: int = 1024) -> DataFrame:
    """Documents that may link two components of a band, with their band.

    ``members``: key, _id, component and main (the component of the band's
    centre).  Documents outside the main component ask all others of the band,
    in pairs of blocks of about ``block`` documents; those with a likely partner
    in another component are returned, for the first band that both share.
    """
    outside = F.col("component") != F.col("main")
    sizes = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
                                       F.ceil(F.sum(outside.cast("int")) / block).cast("int").alias("outer_blocks"))
    rows = members.withColumn("outer", outside).join(sizes.where("outer_blocks > 0"), "key")
    own = lambda n: F.pmod(F.xxhash64("_id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = rows.where("outer").select("key", own("outer_blocks").alias("i"), each("blocks").alias("j"), F.lit(True).alias("asks"), "outer", "_id", "component")
    there = rows.select("key", own("blocks").alias("j"), each("outer_blocks").alias("i"), F.lit(False).alias("asks"), "outer", "_id", "component")
    met = asked.unionByName(there).join(sketched.select("_id", "sketch"), "_id")

    def work(batches: Iterator[dict]) -> Iterator[dict]:
        for rows in groups_of(batches, 3):
            _, _, _, asks, _, _, component, sketch = _columns(rows)
            near, band = np.zeros(len(rows), bool), band_of(rows[0][0], sketch)
            there = np.flatnonzero(~asks)
            for q in np.flatnonzero(asks):
                found = partners(q, there[component[there] != component[q]], sketch, band, least)
                near[found] = True
                near[q] = len(found) > 0
            if near.any():
                yield dict(zip(("key", "i", "j", "asks", "outer", "_id", "component"), zip(*[r[:7] for r, n in zip(rows, near) if n])))

    return map_rows(_sorted_groups(met, "sketch"), work, GROUP)


def outsider_links(candidates: DataFrame, sketched: DataFrame, sets: DataFrame, least: float, percent: int) -> DataFrame:
    """Confirmed links (a, b) between components among ``candidates``.  Each
    pair is compared in the first band that it shares, and a document asks no
    further in a component that it has a link to."""
    met = candidates.join(sketched.select("_id", "sketch"), "_id").join(sets, "_id")

    def work(batches: Iterator[dict]) -> Iterator[dict]:
        for rows in groups_of(batches, 3):
            _, _, _, asks, outer, ids, component, sketch = _columns(rows)
            items = [np.frombuffer(r[8], np.uint64) for r in rows]
            band = band_of(rows[0][0], sketch)
            there = np.flatnonzero(~asks)
            links = []
            for q in np.flatnonzero(asks):
                found = there[(component[there] != component[q]) & (~outer[there] | (ids[there] > ids[q]))]
                found = partners(q, found, sketch, band, least)
                linked: set[int] = set()
                for k in found:
                    if component[k] not in linked and similar(items[q], items[k], percent):
                        linked.add(component[k])
                        links.append((ids[q], ids[k]))
            if links:
                yield dict(zip("ab", zip(*links)))

    return map_rows(_sorted_groups(met, "sketch", "items"), work, "a long, b long")


def _sorted_groups(met: DataFrame, *more: str) -> DataFrame:
    group = ["key", "i", "j"]
    return met.repartition(*group).sortWithinPartitions(*group).select(*group, "asks", "outer", "_id", "component", *more)


def _columns(rows: list[tuple]) -> list[np.ndarray]:
    """The first eight columns of a group; the last of them holds sketches."""
    columns = [*zip(*[r[:8] for r in rows])]
    return [*map(np.array, columns[:7]), np.frombuffer(b"".join(columns[7]), np.uint16).reshape(-1, BUCKETS)]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5,
                    percent: int = 75, margin: float = 0.19) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent``.

    ``margin``: how far below that an estimate may lie before a pair is given
    up unseen (five standard deviations).  A pair at the limit shares one of the
    32 bands with a chance of 0.999995.

    Returns one row per row of ``docs``: the id, n_shingles, component_id
    (smallest id reachable over links) and kept (id = component_id).  Null and
    empty texts have no shingles and stay alone, as do rows with a null id.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    least = percent / 100 - margin
    sketched = frozen(sketches(texts, words_per_shingle))
    # Equal sets are linked at once; one document stands for them from here on.
    sets = sketched.where("set_key is not null and _id is not null").groupBy("set_key").agg(
        F.min("_id").alias("_id"), F.first("sketch").alias("sketch"))
    distinct = frozen(sets)
    keys = band_keys(distinct)
    members = frozen(keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key"))
    popular = members.groupBy("_id").agg(F.sum("n").alias("popularity"))
    centres = members.join(popular, "_id").groupBy("key").agg(
        F.max(F.struct("popularity", F.negate("_id").alias("minus"))).alias("top")).select("key", F.negate("top.minus").alias("centre"))

    def items(batches: Iterator[dict]) -> Iterator[dict]:
        known = WordHashes()
        for b in batches:
            yield {"_id": b["_id"], "items": [shingles(t or "", words_per_shingle, known).tobytes() for t in b["text"]]}

    pairs = members.join(centres, "key").where("_id <> centre").select(
        F.least("_id", "centre").alias("a"), F.greatest("_id", "centre").alias("b")).distinct()
    pairs = frozen(likely(pairs, distinct, least))
    asked = pairs.select(F.explode(F.array("a", "b")).alias("_id"))
    links = frozen(confirmed(pairs, _sets_of(asked, texts, items), percent))
    found = connected_components(links)
    component = F.coalesce("component", "_id")
    placed = members.select("key", "_id").join(found.withColumnRenamed("node", "_id"), "_id", "left").select("key", "_id", component.alias("component"))
    mains = centres.join(found, F.col("centre") == F.col("node"), "left").select("key", F.coalesce("component", "centre").alias("main"))
    left = frozen(outsiders(placed.join(mains, "key"), distinct, least))
    more = outsider_links(left, distinct, _sets_of(left.select("_id"), texts, items), least, percent)
    found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    groups = distinct.join(found, F.col("_id") == F.col("node"), "left").select("set_key", component.alias("component_id"))
    out = sketched.select("_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    out = out.withColumn("component_id", F.when(F.col("_id").isNotNull(), F.coalesce("component_id", "_id")))
    return out.select(F.col("_id").alias(id_col), "n_shingles", "component_id",
                      F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _sets_of(asked: DataFrame, texts: DataFrame, items) -> DataFrame:
    """Full shingle sets of the documents whose ``_id`` is in ``asked``."""
    return frozen(map_rows(texts.join(asked.distinct(), "_id", "left_semi"), items, "_id long, items binary")).dropDuplicates(["_id"])
