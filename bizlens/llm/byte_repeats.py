"""Byte passages that repeat across documents, by sorting suffixes in shards.

A shard holds the stretches of text around the anchors that fall into it, so
that equal passages meet in one shard. Its suffix array and the lengths that
neighbouring suffixes share show which passages are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bizlens.llm import arrays, repeats
from bizlens.llm.suffix_array import common_prefixes, suffix_array

RESULT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
#: Ends each stretch in a shard; UTF-8 text never holds this byte.
END = 0xFF
#: Bytes sorted at once; sorting takes some 100 times as much memory.
SHARD_BYTES = 1 << 19


def _read(texts: pa.RecordBatch):
    data, offsets = arrays.text_arrays(texts.column("text"))
    return arrays.byte_symbols(data), offsets, data


@dataclass
class Stretches:
    """Pieces of text whose windows all have the same anchor; ``starts`` are places in the text of a bucket."""

    anchors: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, at) -> Stretches:
        return Stretches(self.anchors[at], self.owners[at], self.starts[at], self.sizes[at])

    def places(self) -> np.ndarray:
        return repeats.expand(self.starts, self.sizes)


def _runs(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into runs of at most ``SHARD_BYTES`` (or one item)."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        limit = ends[start] - sizes[start] + SHARD_BYTES
        end = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield start, end
        start = end


def _hashes(data: np.ndarray, some: Stretches) -> np.ndarray:
    ends = np.cumsum(some.sizes)
    return arrays.span_hashes(arrays.prefix_sums(arrays.byte_symbols(data[some.places()])), ends - some.sizes, ends)


def _with_longer_anchors(data: np.ndarray, some: Stretches, length: int, gram: int) -> Stretches:
    """The same windows, in stretches that share an anchor of ``gram`` bytes."""
    found = []
    for a, b in _runs(some.sizes):
        run = some.take(slice(a, b))
        places, bounds = run.places(), np.concatenate([[0], np.cumsum(run.sizes)])
        part = repeats.Part(arrays.byte_symbols(data[places]), bounds, run.owners, 0, None, None)
        windows = part.windows(length, gram)
        sizes = windows.stop - windows.first + length - 1
        found.append((windows.anchors, part.owner_of(windows.first), places[windows.first], sizes))
    return Stretches(*(np.concatenate(column) for column in zip(*found)))


def _sort_shard(earlier: np.ndarray, data: np.ndarray, some: Stretches, length: int) -> None:
    """Mark the windows of a shard whose text also starts in a stretch with a smaller owner."""
    text = np.full(len(some.sizes) + int(some.sizes.sum()), END, np.uint8)
    inside = repeats.expand(np.cumsum(some.sizes + 1) - some.sizes - 1, some.sizes)
    place = np.zeros(len(text), np.int64)
    place[inside] = some.places()
    text[inside] = data[place[inside]]
    owner, left = np.full(len(text), repeats.LAST_ID), np.zeros(len(text), np.int64)
    owner[inside] = np.repeat(some.owners, some.sizes)
    left[inside] = np.repeat(some.starts + some.sizes, some.sizes) - place[inside]
    order = suffix_array(text)
    shared = common_prefixes(text, order)[order]
    group = np.cumsum(shared < length)
    whole = left[order] >= length
    order, group = order[whole], group[whole]
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    smallest = np.repeat(np.minimum.reduceat(owner[order], heads), np.diff(np.concatenate([heads, [len(order)]])))
    earlier[place[order[smallest < owner[order]]]] = True


def mark_earlier(earlier: np.ndarray, data: np.ndarray, some: Stretches, length: int, gram: int) -> None:
    """Set ``earlier`` where a window starts whose text also starts in a stretch with a smaller owner.

    Equal windows have equal anchors, so the stretches of an anchor are sorted
    together. If they are more than a shard holds, they are first cut into
    stretches with longer anchors, which fewer windows share.
    """
    if not len(some.sizes):
        return
    hashes = np.concatenate([_hashes(data, some.take(slice(a, b))) for a, b in _runs(some.sizes)])
    order = np.lexsort((some.owners, hashes, some.anchors))
    some, hashes = some.take(order), hashes[order]
    # Equal stretches are sorted once, for their smallest owner.
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    distinct = some.take(new)
    edges = np.flatnonzero(np.concatenate([[True], distinct.anchors[1:] != distinct.anchors[:-1], [True]]))
    # A stretch alone with its anchor has nothing to be compared with.
    counts = np.diff(edges)
    distinct = distinct.take(np.repeat(counts > 1, counts))
    edges = np.concatenate([[0], np.cumsum(counts[counts > 1])])
    weights = np.diff(np.concatenate([[0], np.cumsum(distinct.sizes)])[edges])
    for a, b in _runs(weights):
        shard = distinct.take(slice(edges[a], edges[b]))
        if weights[a] > SHARD_BYTES and gram < length:
            longer = (gram + length + 1) // 2
            mark_earlier(earlier, data, _with_longer_anchors(data, shard, length, longer), length, longer)
        else:
            _sort_shard(earlier, data, shard, length)
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = some.owners > some.owners[first]
    copies = np.flatnonzero(~new)
    for a, b in _runs(some.sizes[copies]):
        copy = copies[a:b]
        windows = some.sizes[copy] - length + 1
        known = earlier[repeats.expand(some.starts[first[copy]], windows)]
        earlier[repeats.expand(some.starts[copy], windows)] = known | np.repeat(later[copy], windows)


def remove_repeated_bytes(docs: DataFrame, length: int = 50, gram: int = 24) -> DataFrame:
    """Remove each byte in a ``length``-byte string that also starts in a document with a smaller id.

    Strings are judged on the input and never cross documents; overlaps count.
    Returns per document the bytes, removed bytes and removed runs, and the
    kept bytes with their digest (they may cut a character, so they are binary).
    NULL counts as empty, a NULL id ranks last, and rows that share an id never
    remove each other's text.
    """

    def stretch(part: repeats.Part, windows: repeats.Windows):
        """The text under each run of windows with a shared anchor."""
        counts = windows.stop - windows.first
        sizes = counts + length - 1
        sums = arrays.prefix_sums(part.symbols)
        hashes = arrays.span_hashes(sums, windows.first, windows.first + sizes)
        data = part.data[repeats.expand(windows.first, sizes)]
        return windows.first, counts, windows.anchors, hashes, sizes, data

    def answer(anchors, owners, sizes, data):
        """Windows whose text also starts in a document with a smaller id."""
        sizes = sizes.astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        earlier = np.zeros(len(data), bool)
        mark_earlier(earlier, data, Stretches(anchors, owners, starts, sizes), length, gram)
        # No window starts in the last bytes of a stretch, so no range goes on into the next one.
        first = np.flatnonzero(earlier[1:] > earlier[:-1]) + 1
        first = np.concatenate([np.flatnonzero(earlier[:1]), first])
        stop = np.flatnonzero(earlier[1:] < earlier[:-1]) + 1
        item = np.searchsorted(starts, first, "right") - 1
        return item, first - starts[item], stop - first

    def finish(marked) -> pa.Table:
        rows, ids = [], []
        for part, starts in marked:
            gone = arrays.covered(np.flatnonzero(starts), length, len(starts))
            ids.append(part.texts.column("doc_id"))
            for a, b in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist()):
                covered = gone[a:b]
                kept = part.data[a:b][~covered].tobytes()
                spans = np.count_nonzero(covered[1:] & ~covered[:-1]) + int(b > a and covered[0])
                rows.append((b - a, b - a - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))
        names = ["doc_id", *(field.split()[0] for field in RESULT.split(", "))]
        return pa.table([pa.chunked_array(ids), *(pa.array(values, kind) for values, kind in columns)], names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return repeats.confirmed_windows(docs, _read, stretch, answer, finish, f"doc_id {id_type}, {RESULT}", length, gram)
