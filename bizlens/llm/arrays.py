"""Whole-column text arithmetic with NumPy, for use inside Spark tasks.

A batch of texts is one run of UTF-8 bytes plus offsets. Words, lines and
windows are found for the whole batch at once; none crosses a text's end.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that end a word when words are split at white space: space and \\t to \\r.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes of text handled at once inside a task; longer single texts are handled alone.
SLICE_BYTES = 1 << 20


def text_arrays(column) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES):
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (or one row)."""
    if not batch.num_rows:
        return
    _, offsets = text_arrays(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


@lru_cache(maxsize=8)
def byte_table(members: bytes, inside: bool = True) -> np.ndarray:
    """A 256-entry lookup: True for the bytes in ``members`` (or for all others)."""
    table = np.full(256, not inside)
    table[list(members)] = inside
    return table


def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return np.diff(total[bounds])


class Runs:
    """Maximal runs of bytes for which ``table`` is True; none crosses a text's end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
        inside = table[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[:-1][np.diff(offsets) > 0]
        first[filled] = inside[filled]
        ends = offsets[1:][np.diff(offsets) > 0] - 1
        last[ends] = inside[ends]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        #: Index of each text's first run, and the number of runs at the end.
        self.bounds = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


#: Spans of any length are hashed modulo this prime. Sums modulo a power of two agree
#: for long sequences that follow a doubling pattern, such as abbabaab...
_PRIME = np.uint64((1 << 61) - 1)
_LOW31, _LOW30 = np.uint64((1 << 31) - 1), np.uint64((1 << 30) - 1)
_SHIFT31, _SHIFT30, _SHIFT61 = np.uint64(31), np.uint64(30), np.uint64(61)
_ROOT = 0x1E3779B97F4A7C15
#: Symbols summed at once, so that all steps stay in the processor's cache.
_PIECE = 1 << 13
_powers: dict[int, np.ndarray] = {}


def _shifted(values: np.ndarray) -> np.ndarray:
    """``values`` times 2^31, below 2^62 and right modulo the prime."""
    return (values >> _SHIFT30) + ((values & _LOW30) << _SHIFT31)


def _reduced(values: np.ndarray) -> np.ndarray:
    """The remainder of ``values`` modulo the prime."""
    values = (values & _PRIME) + (values >> _SHIFT61)
    return np.minimum(values, values - _PRIME)  # Below the prime, the difference wraps around and is larger.


def _times(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Products of remainders modulo the prime."""
    high_one, low_one, high_two, low_two = one >> _SHIFT31, one & _LOW31, two >> _SHIFT31, two & _LOW31
    total = _shifted(high_one * low_two + low_one * high_two)
    total += high_one * high_two * np.uint64(2)
    return _reduced(_reduced(total) + low_one * low_two)


def _power(base: int, size: int) -> np.ndarray:
    """At least ``size`` powers of ``base`` modulo the prime, from the zeroth."""
    table = _powers.get(base, np.ones(1, np.uint64))
    while len(table) < size:
        table = np.concatenate([table, _times(table, np.full(1, pow(base, len(table), int(_PRIME)), np.uint64))])
    _powers[base] = table
    return table[:size]


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` reads the hash of any span; symbols lie between 1 and 2^31."""
    power = _power(_ROOT, len(symbols))
    sums = np.zeros(len(symbols) + 1, np.uint64)
    for start in range(0, len(symbols), _PIECE):
        factor, symbol = power[start : start + _PIECE], symbols[start : start + _PIECE]
        terms = _shifted((factor >> _SHIFT31) * symbol)
        terms += (factor & _LOW31) * symbol
        terms = (terms & _PRIME) + (terms >> _SHIFT61)
        total = _shifted(np.cumsum(terms >> _SHIFT31))
        total += np.cumsum(terms & _LOW31) + sums[start]
        sums[start + 1 : start + 1 + len(total)] = _reduced(total)
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans; equal spans have equal hashes wherever they stand."""
    back = _power(pow(_ROOT, -1, int(_PRIME)), len(sums))
    hashes = np.empty(len(starts), np.uint64)
    for place in range(0, len(starts), _PIECE):
        start, end = starts[place : place + _PIECE], ends[place : place + _PIECE]
        hashes[place : place + _PIECE] = mix(_times(_reduced(sums[end] + _PRIME - sums[start]), back[start]))
    return hashes


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A symbol for each byte."""
    return data.astype(np.uint64) + np.uint64(1)


_BASE = 0x9E3779B97F4A7C15
_steps: dict[int, np.ndarray] = {}


def _step(base: int, size: int) -> np.ndarray:
    """At least ``size`` powers of ``base`` modulo 2^64, from the zeroth."""
    if len(_steps.get(base, ())) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        _steps[base] = np.cumprod(steps)
    return _steps[base][:size]


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive symbols, by first position; for windows of at most a few hundred."""
    count = len(symbols) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _step(_BASE, len(symbols)), out=sums[1:])
    return mix((sums[size:] - sums[:count]) * _step(pow(_BASE, -1, 1 << 64), count))


def starts_within(bounds: np.ndarray, size: int) -> np.ndarray:
    """True at each position from which ``size`` symbols fit into the same text."""
    total = int(bounds[-1])
    fits = np.ones(total, bool)
    for back in range(1, min(size, total + 1)):
        late = bounds[1:] - back
        fits[late[late >= bounds[:-1]]] = False
    return fits[: max(0, total - size + 1)]


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, by doubling window lengths."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    if span < size:
        values = np.minimum(values[: len(values) - (size - span)], values[size - span :])
    return values


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """True at each of ``total`` positions lying in a window that begins at ``starts``."""
    edge = np.zeros(total + size + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return np.cumsum(edge)[:total] > 0


def repeated(values: np.ndarray) -> np.ndarray:
    """True for each value that occurs more than once."""
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    at = np.searchsorted(twice, values)
    return twice[np.minimum(at, len(twice) - 1)] == values


def in_text(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Make hashes of different texts differ, so that equality means 'in the same text'."""
    return mix(values + owner.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
