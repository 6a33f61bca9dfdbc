"""Repair of conversations: the cheapest edits that make their roles alternate.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Turns are kept (free), get another role (2) or are
deleted (3); empty turns are inserted (2).  Blank and repeated turns must go, and a
turn without an end mark costs 1 more if it stays.

What the rest of a conversation costs depends on the last role before it, so it is a
vector of four costs.  Less its least cost, that vector takes few different values.
A table therefore holds, for every such vector and every block of ``BLOCK`` kinds of
turns, the vector before that block.  A conversation is read from its end, one lookup
a block; then its blocks are expanded from the first on, and of equally cheap edits
the alphabetically first are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tasks import frozen, map_rows

BLOCK = 4
SPACES = " \t\n\x0b\x0c\r"
#: Last role before a turn: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [USER, USER, ASSISTANT, USER]  #: the role that an inserted turn gets
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEEP, ROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, ROLE: 2, DELETE: 3, INSERT: 2}
#: Kinds of turns: 2 * role (system, user, assistant, other) + 1 if it has no end mark; or one that must go.
GONE = 8
KINDS = 9


def _keeps(role: int, last: int) -> int | None:
    """What the last role is after a turn of ``role`` was kept, if it may be."""
    after = {0: SYSTEM, 1: USER, 2: ASSISTANT}.get(role)
    return after if after == FOLLOWS[last] or (after == SYSTEM and last == START) else None


def _closed(costs: list[int]) -> tuple[int, ...]:
    """Costs when turns may also be inserted first."""
    for _ in range(3):
        costs = [min(c, COST[INSERT] + costs[FOLLOWS[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


class BlockTables:
    """Cost vectors, the steps between them, and the edits that they imply."""

    def __init__(self, block: int = BLOCK):
        self.end = _closed([0, 99, 99, 0])
        vectors, steps, self.edits = [self.end], [], []
        for v in vectors:  # grows until no new vector turns up
            steps.append([])
            self.edits.append([])
            for kind in range(KINDS):
                options = [self._options(kind, s) for s in range(4)]
                before = _closed([min(c + v[to] for _, c, to in o) for o in options])
                least = min(before)
                known = tuple(c - least for c in before)
                if known not in vectors:
                    vectors.append(known)
                steps[-1].append((vectors.index(known), least))
                self.edits[-1].append([self._trace(options, before, v, s) for s in range(4)])
        self.vectors = vectors
        one = np.array(steps, np.int64)
        self.block, self.to, self.cost = block, one[:, :, 0], one[:, :, 1]
        # Blocks are numbered by their kinds, the first kind counting most.
        for _ in range(block - 1):
            add = self.cost[:, None, :] + one[self.to, :, 1].transpose(0, 2, 1)
            self.to = one[self.to, :, 0].transpose(0, 2, 1).reshape(len(vectors), -1)
            self.cost = add.reshape(len(vectors), -1)
        self.one = steps

    @staticmethod
    def _options(kind: int, last: int) -> list[tuple[str, int, int]]:
        """Edits of a turn: letter, cost, last role after it."""
        found = [(DELETE, COST[DELETE], last)]
        if kind != GONE:
            role, open_end = divmod(kind, 2)
            if (kept := _keeps(role, last)) is not None:
                found.append((KEEP, COST[KEEP] + open_end, kept))
            found.append((ROLE, COST[ROLE] + open_end, FOLLOWS[last]))
        return found

    @staticmethod
    def _trace(options: list, before: tuple, after: tuple, last: int) -> tuple[str, int]:
        """First of the cheapest edits up to and with one turn, and the last role then."""
        letters = ""
        while True:
            found = {letter: to for letter, cost, to in options[last] if cost + after[to] == before[last]}
            if COST[INSERT] + before[FOLLOWS[last]] == before[last]:
                found[INSERT] = FOLLOWS[last]
            letter = min(found)
            letters, last = letters + letter, found[letter]
            if letter != INSERT:
                return letters, last

    def solve(self, kinds: bytes) -> tuple[int, str]:
        """Cost and letters of the edits of a conversation with such turns."""
        vector, total, ends = 0, 0, []
        first = len(kinds) % self.block
        for at in range(len(kinds) - self.block, first - 1, -self.block):
            ends.append(vector)
            code = 0
            for kind in kinds[at:at + self.block]:
                code = code * KINDS + kind
            total += int(self.cost[vector, code])
            vector = int(self.to[vector, code])
        ends.append(vector)
        for kind in reversed(kinds[:first]):
            vector, cost = self.one[vector][kind]
            total += cost
        total += self.vectors[vector][START]

        letters, last = [], START
        for at in [0, *range(first, len(kinds), self.block)] if first else range(0, len(kinds), self.block):
            part = kinds[at:first if at < first else at + self.block]
            if at >= first:
                vector = ends[(len(kinds) - at) // self.block - 1]
            else:
                vector = ends[-1]
            inner = []
            for kind in reversed(part):
                inner.append(vector)
                vector = self.one[vector][kind][0]
            for kind in part:
                edit, last = self.edits[inner.pop()][kind][last]
                letters.append(edit)
        while self.end[last]:
            letters.append(INSERT)
            last = FOLLOWS[last]
        return total, "".join(letters)


def _kind(role: Column, text: Column) -> Column:
    stripped = F.rtrim(text, F.lit(SPACES))
    number = F.coalesce(*[F.when(F.substring(role, 1, 1) == r, i) for i, r in enumerate("sua")], F.lit(3))
    ended = F.substring(stripped, -1, 1).isin(".", "!", "?")
    return F.when(stripped == "", GONE).otherwise(2 * number + F.when(ended, 0).otherwise(1)).cast("int")


def _normalised(turns: DataFrame, id_col: str) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return turns.select(F.col(id_col).alias("_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def _judge(batches: Iterator[dict]) -> Iterator[dict]:
    """One row for each conversation; its turns come in order."""
    tables = BlockTables()
    columns = ("_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits")
    now, held = None, None

    def finished() -> tuple:
        cost, edits = tables.solve(bytes(held["kinds"]))
        gaps = held["last"] - held["least"] + 1 - held["turns"] if held["turns"] else 0
        return (now[0], gaps, held["blank"], held["duplicate"], held["truncated"], held["illegal"], cost, edits)

    for b in batches:
        out = []
        for key, turn, initial, kind, first, n in zip(b["_id"], b["turn"], b["initial"], b["kind"], b["first"], b["n"]):
            if now is None or key != now[0]:
                if now is not None:
                    out.append(finished())
                now = (key,)
                held = dict(kinds=bytearray(), least=turn, last=None, turns=0, blank=0, duplicate=0, truncated=0, illegal=0, role=None)
            if turn is not None and turn != held["last"]:
                if held["turns"] == 0:
                    held["least"] = turn
                held["last"] = turn
                held["turns"] += 1
            if kind == GONE:
                held["blank"] += n
            else:
                held["duplicate"] += n - first
                held["truncated"] += kind % 2 if first else 0
            held["kinds"] += bytes([kind if first else GONE]) + bytes([GONE]) * (n - 1)
            if held["role"] is not None:
                held["illegal"] += held["role"] + initial not in ("su", "ua", "au")
            held["illegal"] += (n - 1) * (initial * 2 not in ("su", "ua", "au"))
            held["role"] = initial
        if out:
            yield dict(zip(columns, zip(*out)))
    if now is not None:
        yield dict(zip(columns, zip(*[finished()])))


def find_edits(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row for each conversation: its id, ``gaps`` (turn numbers missing between
    the least and the greatest), how many turns are ``blank``, ``duplicate`` (role and
    text seen earlier) or ``truncated`` (no end mark), each counted for its first fault
    only, ``illegal`` (neighbours whose roles cannot follow each other), ``cost`` and
    ``edits``: K, R, D or I for each turn kept, given another role, deleted, inserted.

    ``turns`` has the columns turn, role and text.  Turns follow their number, null
    first; equal numbers follow role and digest.  A null role or text is one space.
    Without turns there are no rows.  Copies of a turn are counted before they move;
    then a conversation is one sorted run, of which a task holds a byte for each turn.
    """
    marked = _normalised(turns, id_col).select(
        "_id", "turn", "role", "digest", _kind(F.col("role"), F.col("text")).alias("kind"))
    lines = marked.groupBy("_id", "turn", "role", "digest", "kind").agg(F.count(F.lit(1)).cast("int").alias("n"))
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    earliest = marked.groupBy("_id", "role", "digest").agg(F.min(place).alias("_at")).select(
        F.col("_id").alias("_of"), F.col("role").alias("_role"), F.col("digest").alias("_digest"), F.col("_at.turn").alias("_turn"))
    same = (F.col("_id").eqNullSafe(F.col("_of")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
            & F.col("turn").eqNullSafe(F.col("_turn")))
    ordered = lines.join(earliest, same, "left").select(
        "_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), "kind",
        F.col("_role").isNotNull().cast("int").alias("first"), "n",
    ).repartition("_id").sortWithinPartitions("_id", F.col("turn").asc_nulls_first(), "role", "digest")
    kind = turns.schema[id_col].dataType.simpleString()
    return map_rows(ordered.select("_id", "turn", "initial", "kind", "first", "n"), _judge,
                    f"_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"
                    ).withColumnRenamed("_id", id_col)


def _apply(batches: Iterator[dict]) -> Iterator[dict]:
    """Turns after their edits; each conversation starts with its row of edits."""
    letters, last, at, now = iter(""), START, 0, None
    columns = ("_id", "at", "role", "text")
    out: list[tuple] = []

    def put(role: str, text: str) -> None:
        nonlocal at
        out.append((now, at, role, text))
        at += 1

    def inserts() -> str | None:
        """Inserts turns up to the next letter of another kind."""
        nonlocal last
        for letter in letters:
            if letter != INSERT:
                return letter
            last = FOLLOWS[last]
            put(NAMES[last], "")
        return None

    for b in batches:
        for key, edits, role, text in zip(b["_id"], b["edits"], b["role"], b["text"]):
            if edits is not None:
                inserts()
                letters, last, at, now = iter(edits), START, 0, key
                continue
            letter = inserts()
            if letter == KEEP:
                last = SYSTEM if role[0] == "s" else FOLLOWS[last]
                put(role, text)
            elif letter == ROLE:
                last = FOLLOWS[last]
                put(NAMES[last], text)
        if out:
            yield dict(zip(columns, zip(*out)))
            out.clear()
    inserts()
    if out:
        yield dict(zip(columns, zip(*out)))


def repaired_turns(turns: DataFrame, edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns after the ``edits`` that ``find_edits`` gave: id, ``at`` (from 0), role
    and text.  A conversation is in one partition, in order; its texts pass one by one."""
    rows = _normalised(turns, id_col).withColumn("edits", F.lit(None).cast("string"))
    heads = edits.select(F.col(id_col).alias("_id"), "edits")
    both = rows.unionByName(heads, allowMissingColumns=True).repartition("_id").sortWithinPartitions(
        "_id", F.col("edits").isNull(), F.col("turn").asc_nulls_first(), "role", "digest")
    kind = turns.schema[id_col].dataType.simpleString()
    return map_rows(both.select("_id", "edits", "role", "text"), _apply, f"_id {kind}, at long, role string, text string"
                    ).withColumnRenamed("_id", id_col)


def _digests(batches: Iterator[dict]) -> Iterator[dict]:
    now, digest = None, None
    for b in batches:
        out = []
        for key, at, role, text in zip(*(b[c] for c in ("_id", "at", "role", "text"))):
            if at == 0:
                if digest is not None:
                    out.append((now, digest.hexdigest()))
                now, digest = key, hashlib.sha256()
            digest.update(f"{role}:{text}".encode() if at == 0 else f"\n{role}:{text}".encode())
        if out:
            yield dict(zip(("_id", "repaired_sha256"), zip(*out)))
    if digest is not None:
        yield {"_id": [now], "repaired_sha256": [digest.hexdigest()]}


def repair_report(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``find_edits`` for every id in ``conversations``, also those without turns, with
    the digest of the repaired turns (``role:text``, a line feed between them)."""
    edits = frozen(find_edits(turns, id_col))
    kind = turns.schema[id_col].dataType.simpleString()
    digests = map_rows(repaired_turns(turns, edits, id_col).withColumnRenamed(id_col, "_id"), _digests,
                       f"_id {kind}, repaired_sha256 string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conversations.select(F.col(id_col).alias("_conversation")).distinct()
    found = edits.join(digests, F.col(id_col).eqNullSafe(F.col("_id")), "left")
    return ids.join(found, F.col("_conversation").eqNullSafe(F.col(id_col)), "left").select(
        F.col("_conversation").alias(id_col), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("edits", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
