"""Merkle manifests, repeated words and repaired conversations against plain
versions, over small rows made up for the tests."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from tillstar.llm.merkle import fold, proof_digest, prove, row_digest
from tillstar.llm.turn_repair import BlockTables, repair_report
from tillstar.llm.word_repeats import without_earlier_words


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# --- manifest -------------------------------------------------------------------

def plain_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Last node, and for each leaf what stands before and after it per level."""
    place, steps = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + fan_out] for i in range(0, len(nodes), fan_out)]
        for leaf, i in enumerate(place):
            run, slot = runs[i // fan_out], i % fan_out
            steps[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        place, nodes = [i // fan_out for i in place], [sha(*run) for run in runs]
    return nodes[0], steps


@pytest.mark.parametrize("fan_out", [2, 3])
def test_manifest(spark, fan_out):
    rows = [(i, None if i % 5 == 0 else "ab"[i % 2], "x" * (i % 7) or None, 1) for i in range(23)]
    rows += [(3, "b", "again", 1), (3, "b", "again", 1), (None, "b", None, 1), (40, "single", "ß" * 5000, 1)]
    table = spark.createDataFrame(rows, "id long, kind string, digest string, size int").repartition(3)
    leaves = table.withColumn("leaf", row_digest([F.col("id"), F.col("digest")]))
    proven = prove(leaves, "leaf", "kind", "id", fan_out)
    got = proven.select("id", "kind", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("p"),
                        fold(F.col("leaf"), F.col("steps")).alias("folded"), fold(F.lit("x"), F.col("steps")).alias("other")).collect()

    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for i, kind, digest, _ in rows:
        groups.setdefault(kind, []).append((i is not None, i or 0, sha(text(i), text(digest)), i))
    kinds = sorted(groups, key=lambda k: (k is not None, k or ""))
    trees = [plain_tree([leaf for *_, leaf, _ in sorted(groups[k], key=lambda g: g[:3])], fan_out) for k in kinds]
    root, upper = plain_tree([t[0] for t in trees], fan_out)
    want = [(i, k, leaf, subroot, root, sha(*[a + b for a, b in own + above]))
            for k, (subroot, steps), above in zip(kinds, trees, upper)
            for (*_, leaf, i), own in zip(sorted(groups[k], key=lambda g: g[:3]), steps)]
    assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(map(str, want))
    assert all(r["folded"] == root != r["other"] for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([("a", 1, "g")], "leaf string, id int, kind string")
    row = prove(one, "leaf", "kind", "id").first()
    assert (row["subroot"], row["root"], row["steps"]) == ("a", "a", [])
    assert prove(one.limit(0), "leaf", "kind", "id").count() == 0


# --- repeated words -------------------------------------------------------------

@pytest.mark.parametrize("group", [20_000, 2])
def test_words_of_earlier_documents(spark, group):
    pick = random.Random(4)
    some = lambda n, vocabulary=400: " ".join(f"w{pick.randrange(vocabulary)}ß" for _ in range(n))
    line, long = some(13), some(6000)
    rows = [(i, f"{some(20)} {line}\t{some(i)}") for i in range(30)]
    rows += [(50, long), (49, long), (51, long.replace("w7ß", "W7")), (60, f"{line} {line} {line}"), (61, some(12)), (62, None),
             (63, ""), (None, line), (None, line), (50, long), (64, "a " * 90), (65, "a " * 40), (66, " \n")]
    table = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id long, text string, key string, first int").repartition(4)

    order = lambda i: 2**63 if i is None else i
    least: dict = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in split:
        for at in range(len(w) - 12):
            least[tuple(w[at:at + 13])] = min(least.get(tuple(w[at:at + 13]), order(i)), order(i))
    want = []
    for i, w in split:
        gone = {at + k for at in range(len(w) - 12) if least[tuple(w[at:at + 13])] < order(i) for k in range(13)}
        kept = b" ".join(x for at, x in enumerate(w) if at not in gone)
        want.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    got = without_earlier_words(table, group=group, with_text=True).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert without_earlier_words(table.limit(0)).count() == 0


# --- conversations --------------------------------------------------------------

FAULTS = {"blank": 8, "duplicate": 8, "truncated": 1, None: 0}


def plain_repair(turns: list[tuple[str, str]]) -> tuple[list, int, str, list]:
    """Cheapest edits by a search over (cost, letters)."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    follows, names = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return faults, cost, letters, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        then = follows[last]
        heapq.heappush(heap, (cost + 2, letters + "I", i, then, (*out, (names[then], ""))))
        if i < len(turns):
            (role, text), open_end = turns[i], int(faults[i] == "truncated")
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, last, out))
            if FAULTS[faults[i]] != 8:
                heapq.heappush(heap, (cost + 2 + open_end, letters + "R", i + 1, then, (*out, (names[then], text))))
                if role[:1] == then or (role[:1] == "s" and not last):
                    heapq.heappush(heap, (cost + open_end, letters + "K", i + 1, role[0], (*out, (role, text))))


def made_up_turns(pick: random.Random, n: int) -> list[tuple[str, str]]:
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    return [(pick.choice(roles), pick.choice(["", " \n", "same.", "open", f"turn {i}! ", f"open {i}"])) for i in range(n)]


@pytest.mark.parametrize("block", [1, 3, 4])
def test_block_tables_find_the_first_of_the_cheapest_edits(block):
    tables, pick = BlockTables(block), random.Random(block)
    for _ in range(700):
        turns = made_up_turns(pick, pick.randint(0, 11))
        faults, cost, letters, _ = plain_repair(turns)
        roles = [{"s": 0, "u": 1, "a": 2}.get(role[:1], 3) for role, _ in turns]
        kinds = bytes(8 if FAULTS[f] == 8 else 2 * r + FAULTS[f] for r, f in zip(roles, faults))
        assert tables.solve(kinds) == (cost, letters)


def test_repaired_conversations(spark):
    pick = random.Random(9)
    talks = {i: made_up_turns(pick, pick.randint(1, 12)) for i in range(60)} | {70: made_up_turns(pick, 3000)}
    rows = [(i, 2 * at if i % 2 else at, role, text, "x") for i, turns in talks.items() for at, (role, text) in enumerate(turns)]
    rows += [(80, None, None, None, "x"), (80, None, None, None, "x")]
    talks[80] = [(" ", " "), (" ", " ")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*talks, 90, 90]], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(table, ids).collect()}
    want = {90: (0, 0, 0, 0, 0, 0, "", sha())}
    for i, turns in talks.items():
        faults, cost, letters, out = plain_repair(turns)
        illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        gaps = len(turns) - 1 if i % 2 else 0
        want[i] = (gaps, *counts, illegal, cost, letters, sha("\n".join(f"{r}:{t}" for r, t in out)))
    assert got == want
    assert repair_report(table.limit(0), ids.limit(0)).count() == 0

