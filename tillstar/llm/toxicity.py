"""Toxicity by the nearest labelled examples.

Terms (words and their first letters) that mark toxic examples are chosen by a
likelihood-ratio test.  Documents and examples are TF-IDF vectors over those
terms.  For each document a block-max inverted index finds the exact most
similar examples: blocks of examples are visited from the highest possible
similarity down, until no block left can improve the result.  The examples vote
with the square of their similarity, against a prior that stands for no
evidence, so that the score reads as a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import frozen, map_rows, share

WORD = re.compile(r"[^\W\d_]+")
HELD_OUT = 2


def held_out(doc_id):
    """Every fourth document by the checksum of its id is kept for tests."""
    return F.crc32(doc_id.cast("string")) % 4 == HELD_OUT


def terms_of(piece: str) -> list[str]:
    """Words of a piece of text, and the first four and five letters of longer ones."""
    words = WORD.findall(piece.lower())
    return words + [w[:n] + "*" for w in words for n in (4, 5) if len(w) > n]


class Terms(dict):
    """Numbers of the chosen terms in a piece of text, kept for later pieces."""

    MOST = 400_000

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __reduce__(self):
        return Terms, (self.numbers,)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= self.MOST:
            self.clear()
        found = self[piece] = tuple(self.numbers[t] for t in terms_of(piece) if t in self.numbers)
        return found

    def count(self, text: str) -> Counter:
        return Counter(n for found in filter(None, map(self.__getitem__, text.split())) for n in found)


class BlockMaxIndex:
    """Exact cosine search over unit vectors, in blocks of similar ones."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], width: int, block: int = 64):
        order = sorted(range(len(vectors)), key=lambda i: vectors[i][0][np.argsort(-vectors[i][1])].tolist())
        self.order, self.block = np.array(order, np.int64), block
        blocks = -(-len(order) // block)
        self.bounds = np.zeros((width, blocks))
        self.postings: list[dict[int, tuple[np.ndarray, np.ndarray]]] = []
        for b in range(blocks):
            own: dict[int, list[tuple[int, float]]] = {}
            for at, i in enumerate(order[b * block:(b + 1) * block]):
                for term, weight in zip(*vectors[i]):
                    own.setdefault(int(term), []).append((at, weight))
            self.postings.append({t: (np.array([a for a, _ in p]), np.array([w for _, w in p])) for t, p in own.items()})
            for t, p in own.items():
                self.bounds[t, b] = max(w for _, w in p)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of the ``k`` nearest vectors with a
        similarity above 0; equal ones by position."""
        bounds = weights @ self.bounds[terms]
        places, found = np.empty(0, np.int64), np.empty(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(found) == k and bounds[b] < found[-1]:
                break
            scores = np.zeros(self.block)
            for term, weight in zip(terms.tolist(), weights):
                if posting := self.postings[b].get(term):
                    scores[posting[0]] += weight * posting[1]
            at = np.flatnonzero(scores)
            places = np.concatenate([places, self.order[b * self.block + at]])
            found = np.concatenate([found, scores[at]])
            best = np.lexsort((places, -found))[:k]
            places, found = places[best], found[best]
        return places, found


def sampled_labels(labels: DataFrame, per_class: int) -> DataFrame:
    """Up to ``per_class`` labelled ids of each class, in an order that
    depends on nothing but a hash of the id.  Held-out ids and null labels
    never enter; an id with contradicting labels counts as toxic."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("_id"), F.col("_id")
    return frozen(known.where("toxic = 1").orderBy(*order).limit(per_class).unionByName(
        known.where("toxic = 0").orderBy(*order).limit(per_class)))


def telling_terms(examples: DataFrame, most: int, least_ratio: float = 28.0, least_share: float = 0.9) -> list[str]:
    """Terms that occur in toxic examples far more often than chance allows
    (likelihood ratio), nearly always there (share), strongest first."""
    def work(batches: Iterator[dict]) -> Iterator[dict]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for b in batches:
            for text, toxic in zip(b["text"], b["toxic"]):
                counts[toxic].update(set(terms_of(text or "")))
        terms = [*counts[0].keys() | counts[1].keys()]
        yield {"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]}

    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return []
    found = map_rows(examples.select("text", "toxic"), work, "term string, clean long, toxic long")
    found = found.groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    part = lambda n, size: F.when(n > 0, n * F.log(n / ((F.col("a") + F.col("b")) * size / (bad + good)))).otherwise(0.0)
    ratio = 2 * (part(F.col("a"), bad) + part(F.col("b"), good))
    share = (F.col("a") / bad) / (F.col("a") / bad + F.col("b") / good)
    rows = found.where((share >= least_share) & (F.col("a") >= least_share * (F.col("a") + F.col("b"))) & (ratio >= least_ratio))
    return [r["term"] for r in rows.orderBy(F.desc(ratio), "term").limit(most).collect()]


def toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000, most_terms: int = 4096, k: int = 12,
             no_evidence: float = 1.0, threshold: float = 0.3, row_col: str | None = None) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text) from ``labels`` (doc_id, toxic).

    ``per_class`` bounds the labelled examples of each class and
    ``most_terms`` the terms, and with them all that tasks get by broadcast.
    ``no_evidence`` is the weight of the prior against the votes.

    Returns doc_id, held_out, score (0 to 1), predicted and evidence (the
    nearest examples with their similarity and label).  Texts without telling
    terms, empty and null ones included, get the score of the prior alone, as
    does every text when the labels hold only one class.  ``row_col`` names a number
    of the row that is returned too, for tables whose ids are null or repeated.
    """
    chosen = sampled_labels(labels, per_class)
    row = F.col(row_col) if row_col else F.lit(None)
    texts = docs.select(F.col("doc_id").alias("_id"), "text", row.cast("long").alias("_row"))
    terms = telling_terms(texts.join(F.broadcast(chosen), "_id"), most_terms)  # at most 2 * per_class rows
    counter = share(docs, Terms({t: i for i, t in enumerate(terms)}))

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        known = counter()
        for b in batches:
            found = [known.count(t or "") for t in b["text"]]
            yield {"_id": b["_id"], "_row": b["_row"], "terms": [[*c] for c in found], "counts": [[*c.values()] for c in found]}

    vectors = frozen(map_rows(texts, count, "_id long, _row long, terms array<int>, counts array<int>"))
    idf = np.ones(len(terms))
    seen = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # most_terms at most
    total = vectors.count()
    for r in seen:
        idf[r["term"]] = math.log((1 + total) / r["count"])

    def unit(numbers: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.array(numbers, np.int64)
        weights = (1 + np.log(np.array(counts, float))) * idf[numbers]
        return numbers, weights / np.sqrt(weights @ weights)

    near = vectors.where(F.size("terms") > 0).join(F.broadcast(chosen), "_id").dropDuplicates(["_id"]).orderBy("_id").collect()
    sizes = {r["toxic"]: r["count"] for r in labels.where(~held_out(F.col("doc_id"))).groupBy("toxic").count().collect()}
    prior = sizes.get(1, 0) / max(1, sizes.get(0, 0) + sizes.get(1, 0))
    index = share(docs, BlockMaxIndex([unit(r["terms"], r["counts"]) for r in near], len(terms)))
    ids, toxic = np.array([r["_id"] for r in near], np.int64), np.array([r["toxic"] for r in near], np.int64)

    def score(batches: Iterator[dict]) -> Iterator[dict]:
        near_index = index()
        for b in batches:
            scores, evidence = [], []
            for numbers, counts in zip(b["terms"], b["counts"]):
                at, similar = near_index.search(*unit(numbers, counts), k) if numbers else (np.empty(0, np.int64), np.empty(0))
                votes = similar**2
                scores.append(float((votes @ toxic[at] + no_evidence * prior) / (votes.sum() + no_evidence)))
                evidence.append([{"doc_id": int(i), "similarity": float(s), "toxic": int(y)}
                                 for i, s, y in zip(ids[at], similar, toxic[at])])
            yield {"_id": b["_id"], "_row": b["_row"], "score": scores, "evidence": evidence}

    out = map_rows(vectors, score, "_id long, _row long, score double, "
                                   "evidence array<struct<doc_id: long, similarity: double, toxic: int>>")
    return out.select(F.col("_id").alias("doc_id"), F.coalesce(held_out(F.col("_id")), F.lit(False)).alias("held_out"),
                      "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence",
                      *([F.col("_row").alias(row_col)] if row_col else []))
