"""Suffix arrays of byte strings by induced sorting, on whole numpy arrays.

A suffix is smaller (S) or larger (L) than the one after it. S suffixes that
follow an L one are sorted first; all others are induced from them in one
sweep up and one sweep down the first characters. Each sweep handles all
suffixes that become known at once together.
"""

from __future__ import annotations

import numpy as np

from mercatus.llm.words import FACTOR, mixed


def prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and inverse powers that give the hash of any substring."""
    up = np.full(len(values) + 1, FACTOR, np.uint64)
    down = np.full(len(values) + 1, pow(FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((mixed(values.astype(np.uint64) + np.uint64(1))) * np.cumprod(up)[:-1], out=sums[1:])
    return sums, np.cumprod(down)


def induce(text: np.ndarray, smaller: np.ndarray, first: np.ndarray, sorted_starts: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given that of the starts that are S and follow an L.

    ``first`` has the place of each character's first suffix, and the text's length.
    """
    order = np.full(len(text), -1, np.int64)
    head, tail = first[:-1].copy(), first[1:].copy()

    def put(found: np.ndarray, down: bool) -> None:
        codes = text[found]
        by_code = np.argsort(codes, kind="stable")
        counts = np.bincount(codes, minlength=len(head))
        nth = np.arange(len(found)) - (np.cumsum(counts) - counts)[codes[by_code]]
        if down:
            order[tail[codes[by_code]] - 1 - nth] = found[by_code]
            tail[:] -= counts
        else:
            order[head[codes[by_code]] + nth] = found[by_code]
            head[:] += counts

    def before(found: np.ndarray, kind: bool) -> np.ndarray:
        found = found[found > 0] - 1
        return found[smaller[found] == kind]

    put(sorted_starts[::-1], True)
    for code in range(len(head)):
        done = first[code]
        while done < head[code]:
            done, known = head[code], order[done: head[code]]
            put(before(known, False), False)
        put(before(order[tail[code]: first[code + 1]], False), False)
    tail[:] = first[1:]
    for code in range(len(head) - 1, -1, -1):
        done = first[code + 1]
        while done > tail[code]:
            done, known = tail[code], order[tail[code]: done]
            put(before(known[::-1], True), True)
        put(before(order[first[code]: head[code]][::-1], True), True)
    return order


def doubled(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a string of numbers, from ranks over ever longer prefixes."""
    rank, size = names.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-size] = rank[size:] + 1
        pair = rank * (len(rank) + 1) + following
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank[order] = new
        size *= 2
        if new[-1] == len(rank) - 1 or size >= len(rank):
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. The last value of ``text`` must be 0, and 0 stand nowhere else."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    change = np.flatnonzero(text[:-1] != text[1:])
    rising = text[change] < text[change + 1]
    smaller = np.append(np.repeat(rising, np.diff(change, prepend=-1)), True)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    first = np.concatenate([[0], np.cumsum(np.bincount(text))])
    order = induce(text, smaller, first, starts)
    # pieces between starts are in order now; equal ones get one name
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    pieces = order[is_start[order]]
    place = np.searchsorted(starts, pieces)
    end = np.minimum(np.append(starts, len(text))[place + 1] + 1, len(text))
    sums, down = prefix_sums(text)
    print_ = (sums[end] - sums[pieces]) * down[pieces]
    new = (print_[1:] != print_[:-1]) | (np.diff(end - pieces) != 0)
    names = np.empty(len(starts), np.int64)
    names[place] = np.concatenate([[0], np.cumsum(new)])
    if new.all():
        return order if len(starts) == 0 else induce(text, smaller, first, pieces)
    return induce(text, smaller, first, starts[doubled(names)])


def repeated(text: np.ndarray, length: int) -> np.ndarray:
    """For each place, whether its next ``length`` values also start at another place.

    Suffixes that share a prefix are neighbours in order, so only neighbours
    are compared.
    """
    order = suffix_array(text)
    sums, down = prefix_sums(text)
    whole = order + length <= len(text)
    end = np.minimum(order + length, len(text))
    prints = (sums[end] - sums[order]) * down[order]
    same = (prints[1:] == prints[:-1]) & whole[1:] & whole[:-1]
    out = np.zeros(len(text), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
