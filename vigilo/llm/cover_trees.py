"""Cover trees over blocks of integer vectors, and the assignment of whole subtrees to codebook entries.

A node holds a run of neighbouring rows of its block, all within ``radius`` of its first row.
Its children split that run: each child's first row is more than the child's reach away from
the first rows of the others. Sums over any node come from cumulative sums over the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A child reaches this share of its parent's radius.
SHRINK = 0.6
#: Runs of so few rows are split into single rows at once.
FEW = 8
#: Up to this size of component, sums of squares are exact in 64-bit floats.
EXACT = 1 << 22


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between integer vectors."""
    largest = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if largest < EXACT else np.int64
    a, b = rows.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


@dataclass
class CoverTree:
    """Nodes in levels, the root first: node ``i`` holds ``order[first[i]:end[i]]``."""

    order: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    levels: np.ndarray


def grow(rows: np.ndarray) -> CoverTree:
    """The cover tree of a block of at least one row; equal rows share a leaf."""
    apart = np.sqrt(squared_distances(rows, rows))
    order = np.arange(len(rows))
    nodes, levels = [(-1, 0, len(rows), float(apart[0].max()))], [0]
    begin = 0
    while begin < len(nodes):
        level_end = len(nodes)
        levels.append(level_end)
        for number in range(begin, level_end):
            _, first, end, radius = nodes[number]
            if radius == 0:
                continue
            reach = radius * SHRINK if end - first > FEW else 0.0
            left, place = order[first:end].copy(), first
            while len(left):
                away = apart[left[0], left]
                near = away <= reach
                held = left[near]
                order[place : place + len(held)] = held
                nodes.append((number, place, place + len(held), float(away[near].max())))
                left, place = left[~near], place + len(held)
        begin = level_end
    parent, first, end, radius = (np.array(column) for column in zip(*nodes, strict=True))
    return CoverTree(order, parent, first, end, radius, np.array(levels))


def assign(tree: CoverTree, rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Give every row of the tree to its nearest entry, the lowest of equally near ones.

    Returns runs ``first, end, entry`` over the tree's order, ascending. A node goes to an entry as
    a whole when, by the triangle inequality, no other entry can be as near to any of its rows;
    other nodes are left to their children.
    """
    open_nodes = np.ones(len(tree.parent), bool)
    found = []
    for low, high in zip(tree.levels[:-1], tree.levels[1:]):
        nodes = np.arange(low, high)
        if low:
            nodes = nodes[open_nodes[tree.parent[nodes]]]
            open_nodes[low:high] = False
        if not len(nodes):
            break
        away = squared_distances(rows[tree.order[tree.first[nodes]]], entries)
        best = away.argmin(axis=1)
        nearest = np.sqrt(away[np.arange(len(nodes)), best])
        away[np.arange(len(nodes)), best] = np.iinfo(np.int64).max
        radius = tree.radius[nodes]
        whole = (radius == 0) | (nearest + 2 * radius < np.sqrt(away.min(axis=1)) * (1 - 1e-12) - 1e-6)
        found.append((tree.first[nodes[whole]], tree.end[nodes[whole]], best[whole]))
        open_nodes[nodes] = ~whole
    first, end, entry = (np.concatenate(column) for column in zip(*found, strict=True))
    by_place = np.argsort(first)
    return first[by_place], end[by_place], entry[by_place]
