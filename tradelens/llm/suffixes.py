"""Suffix order of a byte array by two-stage sorting."""

from __future__ import annotations

import numpy as np


def words(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from every position as one big-endian number, padded past the end."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    return np.ndarray(len(text) + depth + 8, ">u8", padded, strides=(1,)).astype(np.uint64)


def rising(text: np.ndarray) -> np.ndarray:
    """Marks the suffixes that are smaller than the one starting a byte later."""
    turns = np.flatnonzero(text[1:] != text[:-1])
    if not len(turns):
        return np.zeros(len(text), bool)
    up = np.concatenate([text[turns] < text[turns + 1], [False]])
    return np.repeat(up, np.diff(np.concatenate([[-1], turns, [len(text) - 1]])))


def _sorted(at: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by their next ``depth`` bytes, eight at a time where they still tie."""
    order = at[np.argsort(eight[at], kind="stable")]
    keys = eight[order]
    tied = np.arange(len(order))
    group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]])) if len(keys) else tied
    for k in range(8, depth, 8):
        alone = np.bincount(group, minlength=1)[group] == 1 if len(group) else np.zeros(0, bool)
        tied, group = tied[~alone], group[~alone]
        if not len(tied):
            break
        group = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]]))
        keys = eight[order[tied] + k]
        within = np.lexsort((keys, group))
        order[tied] = order[tied][within]
        keys = keys[within]
        group = np.cumsum(np.concatenate([[0], (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])]))
    return order


def suffix_order(text: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text`` in the order of their suffixes, exact for the first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. One scan
    over the buckets of first bytes, from small to large, places the others: a
    larger suffix follows from the place of its successor, which lies in an
    earlier bucket or earlier in its own. Each bucket is scanned as a whole.
    """
    small = rising(text)
    direct = _sorted(np.flatnonzero(small), eight, depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if len(text):
        waiting[text[-1]].append(np.array([len(text) - 1]))
    out = []
    for c in range(256):
        bucket = []
        step = np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, np.int64)
        while len(step):
            bucket.append(step)
            step = step[step > 0] - 1
            step = step[text[step] == c]
        bucket.append(direct[ends[c]:ends[c + 1]])
        waiting[c] = []
        done = np.concatenate(bucket)
        out.append(done)
        before = done[done > 0] - 1
        before = before[text[before] > c]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        counts = np.bincount(first, minlength=256)
        at = np.concatenate([[0], np.cumsum(counts)])
        for b in np.flatnonzero(counts):
            waiting[b].append(before[at[b]:at[b + 1]])
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def repeats(text: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Marks valid positions whose next ``length`` bytes also start at an earlier valid one.

    ``length`` is at least 8. Neighbours in suffix order that agree in so many
    bytes belong to one group, and each group's first position stays unmarked.
    """
    eight = words(text, length)
    order = suffix_order(text, eight, length)
    order = order[valid[order]]
    out = np.zeros(len(text), bool)
    if len(order) < 2:
        return out
    alive = np.arange(len(order) - 1)
    for k in [*range(0, length - 8, 8), length - 8]:
        alive = alive[eight[order[alive] + k] == eight[order[alive + 1] + k]]
    same = np.zeros(len(order), bool)
    same[alive + 1] = True
    starts = np.flatnonzero(~same)
    out[order] = True
    out[np.minimum.reduceat(order, starts)] = False
    return out
