"""Long passages that documents share, found without comparing pairs of documents.

Texts are sequences of symbols (bytes or words). Every window of ``size``
symbols has an anchor: its smallest ``gram``-symbol hash. Equal windows have
equal anchors wherever they stand, so it is enough to compare windows whose
anchors occur in several documents.

Documents are dealt into chunks by a hash of their id, anchors into buckets by
their own hash. Chunks and buckets exchange packed arrays, each value once per
chunk however many documents hold it, so a passage copied a million times costs
no more than one that is copied once per chunk:

1. each chunk offers its anchors; buckets reply which ones others have too;
2. each chunk sends the windows around those; buckets reply which of them also
   start in a document with a smaller id;
3. each chunk marks the windows that were confirmed.

A window that starts in a smaller document of the same chunk is decided there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm import arrays

#: Bytes of text handled at once; their hashes take many times as much memory.
SLICE_BYTES = 1 << 18
#: Stands for a NULL id, which ranks after all others.
LAST_ID = np.int64(np.iinfo(np.int64).max)
OFFER = "chunk int, bucket int, anchors binary, several binary"
REQUEST = "chunk int, bucket int, anchors binary, owners binary, places binary, sizes binary, data binary, starts binary, counts binary"
REPLY = "chunk int, starts binary, counts binary"


@dataclass
class Windows:
    """Runs of consecutive windows that have the same anchor."""

    first: np.ndarray
    stop: np.ndarray
    anchors: np.ndarray


@dataclass
class Part:
    """Some texts of a chunk as symbols; ``place`` is their first symbol's place in the chunk."""

    symbols: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    place: int
    texts: pa.RecordBatch
    data: np.ndarray

    def windows(self, size: int, gram: int) -> Windows:
        smallest = arrays.sliding_min(arrays.window_hashes(self.symbols, gram), size - gram + 1)
        whole = arrays.starts_within(self.bounds, size)
        if not len(whole):
            return Windows(*(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64))
        new = whole.copy()
        new[1:] &= ~whole[:-1] | (smallest[1:] != smallest[:-1])
        heads = self.bounds[:-1][self.bounds[:-1] < len(whole)]
        new[heads] = whole[heads]
        first = np.flatnonzero(new)
        last = whole.copy()
        last[:-1] = whole[:-1] & (new[1:] | ~whole[1:])
        return Windows(first, np.flatnonzero(last) + 1, smallest[first])

    def owner_of(self, places: np.ndarray) -> np.ndarray:
        return self.owners[np.searchsorted(self.bounds, places, "right") - 1]


Reader = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def parts_of(table: pa.Table, read: Reader) -> Iterator[Part]:
    """The texts of a chunk in a fixed order, in runs of bounded size."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    place = 0
    for batch in table.to_batches():
        for texts in arrays.slices(batch, limit=SLICE_BYTES):
            symbols, bounds, data = read(texts)
            owners = texts.column("doc_id").cast(pa.int64()).fill_null(int(LAST_ID)).to_numpy(zero_copy_only=False)
            yield Part(symbols, bounds, owners, place, texts, data)
            place += len(symbols)


def ranges(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct places as starts and counts of consecutive ones."""
    if not len(places):
        return places, places
    cut = np.flatnonzero(np.diff(places) != 1) + 1
    edges = np.concatenate([[0], cut, [len(places)]])
    return places[edges[:-1]], np.diff(edges)


def touching(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted disjoint ranges, joined where one begins at the end of another."""
    heads = np.flatnonzero(np.concatenate([[True], starts[1:] != starts[:-1] + counts[:-1]])[: len(starts)])
    return starts[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of the given ranges."""
    skipped = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return np.arange(len(skipped)) + skipped


def array_of(column, kind) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), kind) for value in column]


def joined(column, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *array_of(column, kind)])


def table_of(rows: list[dict], schema: str) -> pa.Table:
    """Packed rows as an Arrow table; arrays become their bytes."""
    fields = [field.split() for field in schema.split(", ")]
    return pa.table({
        name: pa.array(
            [row[name].tobytes() if isinstance(row[name], np.ndarray) else row[name] for row in rows],
            pa.int32() if kind == "int" else pa.binary(),
        )
        for name, kind in fields
    })


def per_bucket(anchors: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Indices of the anchors of each bucket, in their order."""
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for number in np.flatnonzero(np.diff(edges)).tolist():
        yield number, order[edges[number] : edges[number + 1]]


def _short(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """32 bits of an anchor; a chance agreement only costs a comparison later."""
    return (anchors // np.uint64(buckets)).astype(np.uint32)


def _distinct_anchors(parts: Iterator[Part], size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted anchors of a chunk, and whether several of its documents hold them."""
    found = [(w.anchors, part.owner_of(w.first)) for part in parts for w in [part.windows(size, gram)]]
    anchors = np.concatenate([np.zeros(0, np.uint64), *(a for a, _ in found)])
    owners = np.concatenate([np.zeros(0, np.int64), *(o for _, o in found)])
    order = np.argsort(anchors)
    anchors, owners = anchors[order], owners[order]
    heads = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[: len(anchors)])
    if not len(heads):
        return anchors, np.zeros(0, bool)
    return anchors[heads], np.minimum.reduceat(owners, heads) != np.maximum.reduceat(owners, heads)


def confirmed_windows(
    docs: DataFrame,
    read: Reader,
    pack: Callable[[Part, Windows], tuple],
    answer: Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]],
    finish: Callable[[Iterator[tuple[Part, np.ndarray]]], pa.Table],
    schema: str,
    size: int,
    gram: int,
) -> DataFrame:
    """Run the exchange described above and return what ``finish`` makes of each chunk.

    ``read`` turns texts into symbols; ``pack`` turns runs of windows into items
    (first place, windows, hash, data); ``answer`` decides which windows of the
    items that met in a bucket start in a smaller document, as disjoint ranges
    (item, first window, windows); ``finish`` gets each
    part with a flag per symbol: does a confirmed window start there.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("chunk"), "doc_id", "text")

    def offer(key, table):
        anchors, several = _distinct_anchors(parts_of(table, read), size, gram)
        rows = [
            {"chunk": key[0].as_py(), "bucket": b, "anchors": _short(anchors[at], count), "several": np.packbits(several[at])}
            for b, at in per_bucket(anchors, count)
        ]
        return table_of(rows, OFFER)

    def meet(table):
        offered = array_of(table["anchors"], np.uint32)
        shared = arrays.repeated(np.concatenate(offered))
        ends = np.cumsum([len(x) for x in offered])
        rows = []
        for chunk, bucket, some, several, end in zip(*(table[c].to_pylist() for c in ("chunk", "bucket")), offered, array_of(table["several"], np.uint8), ends):
            both = shared[end - len(some) : end] | np.unpackbits(several, count=len(some)).astype(bool)
            rows.append({"chunk": chunk, "bucket": bucket, "anchors": b"", "several": np.packbits(both)})
        return table_of(rows, OFFER)

    def ask(key, table, replies):
        if not table.num_rows:
            return table_of([], REQUEST)
        anchors, _ = _distinct_anchors(parts_of(table, read), size, gram)
        bits = dict(zip(replies["bucket"].to_pylist(), array_of(replies["several"], np.uint8)))
        shared = np.zeros(len(anchors), bool)
        for bucket, at in per_bucket(anchors, count):
            shared[at] = np.unpackbits(bits[bucket], count=len(at)).astype(bool)
        shared = anchors[shared]
        items = []
        for part in parts_of(table, read):
            windows = part.windows(size, gram)
            at = np.minimum(np.searchsorted(shared, windows.anchors), max(0, len(shared) - 1))
            keep = shared[at] == windows.anchors if len(shared) else np.zeros(len(at), bool)
            windows = Windows(windows.first[keep], windows.stop[keep], windows.anchors[keep])
            places, counts, anchor, hashes, sizes, data = pack(part, windows)
            items.append((places + part.place, counts, anchor, hashes, part.owner_of(places), sizes, data))
        places, counts, anchor, hashes, owners, sizes = (np.concatenate(x) for x in list(zip(*items))[:6])
        data = np.concatenate([x[6] for x in items])
        del items
        # Equal items: the smallest document asks for all; larger ones of this chunk are decided.
        order = np.lexsort((owners, hashes))
        heads = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[: len(order)]
        smallest = np.empty(len(order), np.int64)
        smallest[order] = owners[order][heads][np.cumsum(heads) - 1] if len(order) else 0
        decided = owners > smallest
        gone = np.argsort(places[decided])
        chunk = key[0].as_py()
        empty = np.zeros(0, np.int64)
        rows = [{
            "chunk": chunk, "bucket": chunk, "anchors": empty, "owners": empty, "places": empty, "sizes": empty,
            "data": empty, "starts": places[decided][gone], "counts": counts[decided][gone],
        }]
        open_items = np.flatnonzero(~decided)
        data_at = np.concatenate([[0], np.cumsum(sizes)])
        for bucket, at in per_bucket(anchor[open_items], count):
            at = open_items[at]
            rows.append({
                "chunk": chunk, "bucket": bucket, "anchors": anchor[at], "owners": owners[at], "places": places[at],
                "sizes": sizes[at].astype(np.int32), "data": data[expand(data_at[at], sizes[at])].tobytes(), "starts": empty, "counts": empty,
            })
        del data
        return table_of(rows, REQUEST)

    def decide(table):
        chunks = np.array(table["chunk"].to_pylist())
        each = array_of(table["places"], np.int64)
        source = np.repeat(np.arange(len(each)), [len(x) for x in each])
        item, offset, many = answer(
            joined(table["anchors"], np.uint64), joined(table["owners"], np.int64),
            joined(table["sizes"], np.int32), joined(table["data"], np.uint8),
        )
        found, source = joined(table["places"], np.int64)[item] + offset, source[item]
        order = np.lexsort((found, source))
        found, many = found[order], many[order]
        edges = np.searchsorted(source[order], np.arange(len(each) + 1))
        rows = []
        for row, decided in enumerate(zip(array_of(table["starts"], np.int64), array_of(table["counts"], np.int64))):
            asked = slice(edges[row], edges[row + 1])
            starts, counts = decided if len(decided[0]) else touching(found[asked], many[asked])
            if len(starts):
                rows.append({"chunk": int(chunks[row]), "starts": starts.astype(np.int64), "counts": counts.astype(np.int64)})
        return table_of(rows, REPLY)

    def mark(table, replies):
        # No window is confirmed twice, so the ranges are disjoint.
        starts, counts = joined(replies["starts"], np.int64), joined(replies["counts"], np.int64)
        order = np.argsort(starts)
        starts, stops = starts[order], (starts + counts)[order]

        def marked():
            for part in parts_of(table, read):
                flags = np.zeros(len(part.symbols), bool)
                low = np.searchsorted(stops, part.place, "right")
                high = np.searchsorted(starts, part.place + len(flags))
                first = np.maximum(starts[low:high] - part.place, 0)
                flags[expand(first, np.minimum(stops[low:high] - part.place, len(flags)) - first)] = True
                yield part, flags

        return finish(marked())

    grouped = chunked.groupBy("chunk")
    shared = grouped.applyInArrow(offer, OFFER).groupBy("bucket").applyInArrow(meet, OFFER)
    asked = grouped.cogroup(shared.groupBy("chunk")).applyInArrow(ask, REQUEST)
    decided = asked.groupBy("bucket").applyInArrow(decide, REPLY)
    return grouped.cogroup(decided.groupBy("chunk")).applyInArrow(mark, schema)
