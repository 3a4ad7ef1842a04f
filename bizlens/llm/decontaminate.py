"""Benchmark passages inside documents.

A document is read through windows as long as each benchmark item; one that is
shorter than the item is a single window. Windows and items get SimHash fingerprints of their five-word shingles. Fingerprints are
cut into one block more than the radius, so two within the radius agree on at
least one block; items found by a block are then compared exactly, by the
weighted Jaccard similarity of their shingles.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm import arrays
from bizlens.llm.licenses import words_of

SHINGLE = 5
BITS = 64
#: Benchmark text sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20
LEAKS = "item_id bigint, first_word bigint, n_words bigint, similarity double"


def _shingles(words: np.ndarray) -> np.ndarray:
    return arrays.window_hashes(words, SHINGLE)


def _fingerprints(shingles: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every ``size`` consecutive shingles; repeated shingles weigh more."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    total = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(total[size:] - total[:-size] > 0, axis=1).view(np.uint64)[:, 0]


@dataclass
class Item:
    item_id: int
    shingles: np.ndarray
    counts: Counter


class HammingIndex:
    """Finds all fingerprints within ``radius`` bits through equal blocks of bits."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints, self.radius = fingerprints, radius
        edges = np.linspace(0, BITS, radius + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.tables = []
        for shift, mask in self.blocks:
            table: dict[int, list[int]] = {}
            for number, value in enumerate(((fingerprints >> shift) & mask).tolist()):
                table.setdefault(value, []).append(number)
            self.tables.append({value: np.array(found) for value, found in table.items()})

    def near(self, fingerprint: np.uint64) -> np.ndarray:
        """Numbers of all indexed fingerprints within the radius."""
        keys = [int((fingerprint >> shift) & mask) for shift, mask in self.blocks]
        found = [table[key] for table, key in zip(self.tables, keys) if key in table]
        if not found:
            return np.zeros(0, int)
        some = np.unique(np.concatenate(found))
        return some[np.bitwise_count(self.fingerprints[some] ^ fingerprint) <= self.radius]


class LeakFinder:
    """Searches texts for items of one block of the benchmark."""

    def __init__(self, items: list[tuple[int, str]], radius: int, least: float):
        self.least = least
        self.by_size: dict[int, tuple[list[Item], HammingIndex]] = {}
        sized: dict[int, list[Item]] = {}
        for item_id, text in items:
            shingles = _shingles(words_of(*arrays.text_arrays(pa.array([text], pa.string())))[1])
            if len(shingles):
                sized.setdefault(len(shingles), []).append(Item(item_id, shingles, Counter(shingles.tolist())))
        for size, group in sized.items():
            prints = np.array([_fingerprints(item.shingles, size)[0] for item in group], np.uint64)
            self.by_size[size] = group, HammingIndex(prints, radius)
        every = [(shingle, size) for size, group in sized.items() for item in group for shingle in item.counts]
        self.sizes_of: dict[int, set[int]] = {}
        for shingle, size in every:
            self.sizes_of.setdefault(shingle, set()).add(size)
        self.known = np.array(sorted(self.sizes_of), np.uint64)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.known >> np.uint64(44)] = True

    def find(self, texts) -> list[tuple[int, int, int, int, float]]:
        """(text, item, first word, words, similarity): the best window of each leaked item."""
        if not len(self.known):
            return []
        words, hashes = words_of(*arrays.text_arrays(texts))
        shingles = _shingles(hashes)
        # A window can only be similar if it holds enough shingles of the benchmark.
        hits = np.flatnonzero(self.likely[shingles >> np.uint64(44)] & arrays.starts_within(words.bounds, SHINGLE))
        at = np.minimum(np.searchsorted(self.known, shingles[hits]), len(self.known) - 1)
        hits = hits[self.known[at] == shingles[hits]]
        owners = np.searchsorted(words.bounds, hits, "right") - 1
        widest = max(self.by_size)
        cut = np.flatnonzero((np.diff(hits) > widest) | (np.diff(owners) > 0)) + 1
        found = []
        for cluster, owner in zip(np.split(hits, cut), owners[np.concatenate([[0], cut])] if len(hits) else ()):
            text, start, stop = int(owner), words.bounds[owner], words.bounds[owner + 1] - SHINGLE + 1
            best: dict[int, tuple] = {}
            for size in sorted(set().union(*(self.sizes_of[s] for s in set(shingles[cluster].tolist())))):
                low, high = max(start, cluster[0] - size + 1), min(stop, cluster[-1] + size)
                width = min(size, high - low)  # Less than the item only if the whole document is.
                here = np.zeros(high - low + 1, np.int64)
                here[cluster - low + 1] = 1
                held = np.cumsum(here)
                wanted = np.flatnonzero(held[width:] - held[:-width] >= self.least * size)
                if not len(wanted):
                    continue
                first, last = int(wanted[0]), int(wanted[-1]) + width
                prints = _fingerprints(shingles[low + first : low + last], width)
                group, index = self.by_size[size]
                for window in wanted.tolist():
                    near = index.near(prints[window - first])
                    if not len(near):
                        continue
                    own = Counter(shingles[low + window : low + window + width].tolist())
                    for item in (group[number] for number in near):
                        both = (own & item.counts).total()
                        similarity = both / (size + width - both)
                        if similarity >= self.least and similarity > best.get(item.item_id, (0,))[0]:
                            best[item.item_id] = similarity, int(low + window - start), width + SHINGLE - 1
            found += [(text, item, first, size, similarity) for item, (similarity, first, size) in best.items()]
        strongest: dict[tuple, tuple] = {}
        for leak in found:
            if leak[4] > strongest.get(leak[:2], (0,) * 5)[4]:
                strongest[leak[:2]] = leak
        return list(strongest.values())


def _finders(benchmark: DataFrame, radius: int, least: float):
    """A broadcast finder for each block of the benchmark; blocks have bounded size."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield items.sparkSession.sparkContext.broadcast(LeakFinder([tuple(row) for row in part.collect()], radius, least))


def find_leaks(docs: DataFrame, benchmark: DataFrame, radius: int = 18, least: float = 0.8) -> DataFrame:
    """One row for each benchmark item that a document holds, with its best window.

    Words are lower-cased runs of letters and digits. Items of fewer than five
    words have no shingles and are not searched for; NULL and empty texts hold
    nothing. Repeated documents are searched one by one, repeated items count once.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {LEAKS}"
    names = [field.split()[0] for field in schema.split(", ")]
    found = docs.sparkSession.createDataFrame([], schema)
    for finder in _finders(benchmark, radius, least):

        def search(batches, finder=finder):
            for batch in batches:
                for part in arrays.slices(batch):
                    if leaks := finder.value.find(part.column("text")):
                        text, item, first, size, similarity = zip(*leaks)
                        owners = part.column("doc_id").take(pa.array(text))
                        columns = [owners, *(pa.array(x, pa.int64()) for x in (item, first, size)), pa.array(similarity)]
                        yield pa.RecordBatch.from_arrays(columns, names=names)

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, radius: int = 18, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for finder in _finders(benchmark, radius, least):

        def clean(batches, finder=finder):
            for batch in batches:
                for part in arrays.slices(batch):
                    keep = np.ones(part.num_rows, bool)
                    keep[[leak[0] for leak in finder.value.find(part.column("text"))]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
