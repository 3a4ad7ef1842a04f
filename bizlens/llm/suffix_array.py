"""Suffix arrays of byte strings by induced sorting, in whole-bucket NumPy steps."""

from __future__ import annotations

import numpy as np

from bizlens.llm import arrays


def smaller_types(text: np.ndarray) -> np.ndarray:
    """True for each suffix that is smaller than the next one (the end is smallest)."""
    if not len(text):
        return np.zeros(0, bool)
    last = np.flatnonzero(np.concatenate([text[1:] != text[:-1], [True]]))
    rises = np.concatenate([text[last[:-1]] < text[last[:-1] + 1], [False]])
    return np.repeat(rises, np.diff(np.concatenate([[-1], last])))


def _grouped(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable order by symbol, with the symbols found and their counts."""
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=256)
    found = np.flatnonzero(counts)
    return order, found, counts[found]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the leftmost-smaller ones in ``seeds``."""
    size = len(text)
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    heads = ends - counts
    turn = heads + np.bincount(text[~smaller], minlength=256)  # larger suffixes come first
    result = np.full(size, -1, np.int64)

    # Larger suffixes, from small to large: each stands in its bucket after those before it.
    seed_order, found, many = _grouped(text[seeds])
    seeds = seeds[seed_order]
    seed_of = dict(zip(found.tolist(), np.split(seeds, np.cumsum(many)[:-1])))
    fill = heads.copy()

    def place_larger(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            order, found, many = _grouped(text[before])
            start = np.repeat(fill[found] - np.cumsum(many) + many, many)
            result[start + np.arange(len(before))] = before[order]
            fill[found] += many

    place_larger(np.array([size]))
    for symbol in np.flatnonzero(counts).tolist():
        done = heads[symbol]
        while done < fill[symbol]:  # a bucket can add to itself
            done, now = fill[symbol], result[done : fill[symbol]]
            place_larger(now)
        if symbol in seed_of:
            place_larger(seed_of[symbol])

    # Smaller suffixes, from large to small, filling each bucket from its end.
    fill = ends.copy()

    def place_smaller(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[smaller[before]]
        if len(before):
            order, found, many = _grouped(text[before])
            start = np.repeat(fill[found] + np.cumsum(many) - many - 1, many)
            result[start - np.arange(len(before))] = before[order]
            fill[found] -= many

    for symbol in np.flatnonzero(counts)[::-1].tolist():
        done = ends[symbol]
        while done > fill[symbol]:
            done, now = fill[symbol], result[fill[symbol] : done][::-1]
            place_smaller(now)
        place_smaller(result[heads[symbol] : turn[symbol]][::-1])
    return result


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Suffix order of a string over many names, by doubling the compared length."""
    rank, span = names.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-span] = rank[span:] + 1
        key = rank * (len(rank) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(new) - 1:
            return order
        span *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``text`` (bytes), from the smallest to the largest.

    The suffixes are classified; the substrings between leftmost-smaller ones
    are sorted by a first induction and named; the order of the string of names
    orders the leftmost-smaller suffixes, and a second induction all others.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    smaller = smaller_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        first = _induce(text, smaller, leftmost)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        ordered = first[is_leftmost[first]]
        stop = np.empty(len(text), np.int64)
        stop[leftmost] = np.concatenate([leftmost[1:] + 1, [len(text)]])
        sums = arrays.prefix_sums(arrays.byte_symbols(text))
        same = arrays.span_hashes(sums, ordered, stop[ordered])
        lengths = stop[ordered] - ordered
        new = (same[1:] != same[:-1]) | (lengths[1:] != lengths[:-1])
        new |= (ordered[1:] == leftmost[-1]) | (ordered[:-1] == leftmost[-1])  # it ends with the text
        name = np.empty(len(text), np.int64)
        name[ordered] = np.concatenate([[0], np.cumsum(new)])
        leftmost = ordered if new.all() else leftmost[_order_of_names(name[leftmost])]
    return _induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length that each suffix shares with its predecessor in ``order``, by text position.

    Where the symbols before both are equal, the length is one less than that of
    the position before, so only the other positions are compared.
    """
    size = len(text)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(size)
    compared = np.ones(size, bool)
    inner = np.flatnonzero((place > 0) & (before > 0))
    compared[inner] = text[inner - 1] != text[before[inner] - 1]
    at = np.flatnonzero(compared & (before >= 0))
    other, length = before[at], np.zeros(len(at), np.int64)
    sums = arrays.prefix_sums(arrays.byte_symbols(text))
    # Eight bytes from each position on as one number: most comparisons need no hashes.
    eight = np.ndarray(size, "<u8", np.concatenate([text, np.zeros(8, np.uint8)]), strides=(1,))

    def grow(some: np.ndarray, step: int) -> np.ndarray:
        """Those of ``some`` whose next ``step`` symbols agree; their lengths grow by it."""
        some = some[np.maximum(at[some], other[some]) + length[some] + step <= size]
        a, b = at[some] + length[some], other[some] + length[some]
        if step <= 8:
            some = some[(eight[a] ^ eight[b]) & np.uint64((1 << 8 * step) - 1) == 0]
        else:
            some = some[arrays.span_hashes(sums, a, a + step) == arrays.span_hashes(sums, b, b + step)]
        length[some] += step
        return some

    step = 8
    agreeing = grow(np.arange(len(at)), step)
    while len(agreeing := grow(agreeing, step)):
        step *= 2
    while step > 1:
        step //= 2
        grow(np.flatnonzero(length >= (2 * step if step >= 8 else 0)), step)
    shared = np.zeros(size, np.int64)
    shared[at] = length
    source = np.maximum.accumulate(np.where(compared, place, 0))
    return np.where(compared, shared, shared[source] - (place - source))
