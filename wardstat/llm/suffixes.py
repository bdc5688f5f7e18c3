"""Deep-shallow sorting of many equally long substrings of one buffer.

Substrings are first sorted by a multikey sort to a shallow depth, eight bytes a
key; only ties go on to the next key. Groups that are still tied share a long
prefix. They are ordered as blind tries: every member is compared with the
group's first member once, and branches off at the first byte that differs.
Members of one branch form the next groups. All groups advance together.
"""

from __future__ import annotations

import numpy as np

WORD, SHALLOW = 8, 32
ROWS = 1 << 18


def _ties(group: np.ndarray) -> np.ndarray:
    """Positions in groups of two or more."""
    same = group[1:] == group[:-1]
    return np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same]))


def _split(order: np.ndarray, group: np.ndarray, at: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Sort the positions ``at`` by key within their groups and renumber them; returns the sorted keys."""
    by = np.lexsort((key, group[at]))
    order[at], key = order[at][by], key[by]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (group[at][1:] != group[at][:-1]) | (key[1:] != key[:-1])
    group[at] = at[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
    return key


def _branches(raw: np.ndarray, ours: np.ndarray, firsts: np.ndarray, length: int) -> np.ndarray:
    """Sort key of each substring relative to its group's first: smaller ones, equal ones, greater ones."""
    keys = np.empty(len(ours), np.int64)
    span = np.arange(SHALLOW, length)
    for a in range(0, len(ours), ROWS):
        mine, first = raw[ours[a : a + ROWS, None] + span], raw[firsts[a : a + ROWS, None] + span]
        differs = mine != first
        depth = differs.argmax(axis=1)
        rows = np.arange(len(depth))
        byte, less = mine[rows, depth].astype(np.int64), mine[rows, depth] < first[rows, depth]
        branch = np.where(less, depth << 8 | byte, (2 << 40) + ((length - depth) << 8 | byte))
        keys[a : a + ROWS] = np.where(differs[rows, depth], branch, 1 << 40)
    return keys


def sort_substrings(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the substrings of ``length`` bytes (over ``SHALLOW``) at ``starts``, and their groups.

    ``order`` lists indices of ``starts`` by substring, equal ones by index. ``group`` has for
    each place in it the first place with an equal substring.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, WORD):
        at = _ties(group)
        bytes_ = raw[starts[order[at], None] + np.arange(depth, depth + WORD)]
        _split(order, group, at, bytes_.view(">u8").ravel().astype(np.uint64))
    at = _ties(group)
    while len(at):
        key = _split(order, group, at, _branches(raw, starts[order[at]], starts[order[group[at]]], length))
        at = at[key != 1 << 40]
        at = at[_ties(group[at])] if len(at) else at
    return order, group
