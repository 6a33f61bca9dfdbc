"""Linear suffix array construction by grouping.

Suffixes are grouped by their longest Lyndon prefix.  Groups are processed from
the greatest down: each suffix of a group has a pointer to the last position
before it that belongs to a smaller group, and the suffixes pointed to are split
off into greater groups by how often they were hit.  Once all groups are fixed,
one pass over the array emits their members in order.  Nothing is renamed and no
smaller problem is solved recursively.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of the suffixes of ``symbols`` in ascending order.  The
    last symbol must be smaller than all others."""
    n = len(symbols)
    group, members, start_of = [0] * n, {}, {}  # a group is named by its first rank; start_of: by the rank after its last
    order = np.argsort(np.array(symbols, np.int64), kind="stable").tolist()
    start = 0
    for _, same in groupby(order, key=symbols.__getitem__):
        members[start] = own = list(same)
        for i in own:
            group[i] = start
        start_of[start + len(own)] = start
        start += len(own)
    size = {start: len(own) for start, own in members.items()}
    before = [-1] * n

    end = n
    while end:
        start = start_of[end]
        hits: list[list[int]] = []  # [position, how many suffixes point there]; positions ascend
        for i in members.pop(start):
            if group[i] != start:
                continue  # split off meanwhile
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                if hits and hits[-1][0] == j:
                    hits[-1][1] += 1
                else:
                    hits.append([j, 1])
        if len(hits) == 1:
            split = [[hits[0][0]]]
        else:
            parts: dict[tuple[int, int], list[int]] = {}
            for j, count in hits:
                parts.setdefault((-count, group[j]), []).append(j)
            split = [parts[k] for k in sorted(parts)]
        for part in split:
            old = group[part[0]]
            if len(part) < size[old]:
                last = old + size[old]
                new = last - len(part)
                size[old] -= len(part)
                size[new] = len(part)
                start_of[last], start_of[new] = new, old
                members[new] = part
                for j in part:
                    group[j] = new
        end = start

    out = [-1] * n
    out[0] = n - 1
    free = {start: start for start in size}
    placed = [False] * n
    placed[n - 1] = True
    for rank in range(n):
        j = out[rank] - 1
        while j >= 0 and not placed[j]:
            at = free[group[j]]
            out[at] = j
            free[group[j]] = at + 1
            placed[j] = True
            j = before[j]
    return out


def sorted_rows(rows: np.ndarray, block: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long byte strings, and how many bytes each shares with
    the one before it (0 for the first).

    The rows are cut into blocks, the blocks numbered in their order, and the
    suffix array of all rows behind each other gives the order of the rows.
    """
    n, width = rows.shape
    per_row = -(-width // block)
    padded = np.zeros((n, per_row * block), np.uint8)
    padded[:, :width] = rows
    cells = np.ascontiguousarray(padded).view(f"V{block}").ravel()
    _, rank = np.unique(cells, return_inverse=True)
    text = np.ones((n, per_row + 1), np.int64)  # 1 ends a row, 0 ends the text
    text[:, :per_row] = rank.reshape(n, per_row) + 2
    found = np.array(suffix_array([*text.ravel().tolist(), 0]), np.int64)[1:]
    order = found[found % (per_row + 1) == 0] // (per_row + 1)
    differs = rows[order[1:]] != rows[order[:-1]]
    shared = np.where(differs.any(1), differs.argmax(1), width)
    return order, np.concatenate([[0], shared]).astype(np.int64)
