"""Near-duplicate documents by SimHash fingerprints, joined on a grid of bit counts.

A fingerprint is cut into 32 segments of two bits, and each segment replaced by
the number of its ones. Two fingerprints differ in at least as many bits as
their counts differ in sum (the Manhattan distance of the counts), so
fingerprints within four bits are close on the grid of counts too. The grid is
split into three parts of segments: of a sum of at most four, some two parts
together hold at most two. For each two parts, a fingerprint is therefore sent
to its own grid point and to all points one step away; two fingerprints within
two steps meet at one of them. Those that meet are compared bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm import arrays
from bizlens.operators.components import smallest_members
from bizlens.session import ensure_checkpoint_dir

SHINGLE = 4
SEED = 42
#: Bits in which linked fingerprints may differ. The grid is laid out for this number.
RADIUS = 4
#: First bits of the three parts of the grid, and its end.
PARTS = (0, 22, 42, 64)
_EVEN_BITS = np.uint64(0x5555555555555555)
#: Links held in a task before they are reduced to one for each fingerprint.
_MANY_LINKS = 1 << 20


def fingerprint(text: str | None) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-SHINGLE].tolist()]
    stops = (ends[SHINGLE - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:stop], SEED) for start, stop in zip(starts, stops)], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer, of every document."""

    def run(batches):
        for batch in batches:
            bits = np.fromiter((fingerprint(text.as_py()) for text in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, bits bigint")


def bit_counts(bits: np.ndarray) -> np.ndarray:
    """Ones in each two-bit segment, written into that segment."""
    return bits - ((bits >> np.uint64(1)) & _EVEN_BITS)


def grid_points(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid points that each fingerprint is sent to, and the index of that fingerprint.

    The part left out is filled with ones: a count of three, which no segment has.
    """
    counts, points, owners = bit_counts(bits), [], []
    everyone = np.arange(len(bits))
    for low, high in zip(PARTS, PARTS[1:]):
        left_out = np.uint64((1 << high) - (1 << low))
        home = counts | left_out
        points.append(home)
        owners.append(everyone)
        for shift in (place for place in range(0, 64, 2) if not low <= place < high):
            one, segment = np.uint64(1 << shift), (counts >> np.uint64(shift)) & np.uint64(3)
            up, down = np.flatnonzero(segment < 2), np.flatnonzero(segment > 0)
            points += [home[up] + one, home[down] - one]
            owners += [up, down]
    return np.concatenate(points), np.concatenate(owners)


def _smallest_linked(one: np.ndarray, two: np.ndarray, size: int) -> np.ndarray:
    """The smallest index connected to each of ``size`` indices by the links between ``one`` and ``two``."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[one], root[two])
        before = root.copy()
        for side in (one, two):
            np.minimum.at(root, before[side], least)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root


def _links(points: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints which share a point and are within the radius.

    Rows are ordered by point. Each is compared with the rows that follow at its
    point; links are reduced to one a fingerprint, however many of them meet.
    """
    ends = np.searchsorted(points, points, "right")
    names, index = np.unique(bits, return_inverse=True)
    everyone = np.arange(len(names))
    root, pairs, held = everyone, [], 0
    left, ahead = np.arange(len(points)), 1
    while len(left):
        left = left[left + ahead < ends[left]]
        near = left[np.bitwise_count(bits[left] ^ bits[left + ahead]) <= RADIUS]
        near = near[root[index[near]] != root[index[near + ahead]]]
        pairs.append((index[near], index[near + ahead]))
        held += len(near)
        ahead += 1
        if held > _MANY_LINKS or held and not len(left):
            root = _smallest_linked(*map(np.concatenate, zip(*pairs, (everyone, root))), len(names))
            pairs, held = [], 0
    linked = np.flatnonzero(root != everyone)
    return names[linked], names[root[linked]]


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``bits`` within the radius, directly or through others."""

    def spread(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                bits = batch.column("bits")[start : start + 4096].to_numpy().view(np.uint64)
                points, owner = grid_points(bits)
                columns = [pa.array(points.view(np.int64)), pa.array(bits[owner].view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["point", "bits"])

    def meet(batches):
        held = [np.zeros(0, np.int64)] * 2  # Rows of a point that may go on in the next batch.
        for batch in batches:
            rows = [np.concatenate([old, batch.column(name).to_numpy()]) for old, name in zip(held, ("point", "bits"))]
            cut = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            held = [column[cut:] for column in rows]
            yield linked(*(column[:cut] for column in rows))
        yield linked(*held)

    def linked(points, bits):
        one, two = _links(points, bits.view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(one.view(np.int64)), pa.array(two.view(np.int64))], names=["a", "b"])

    met = distinct.select("bits").mapInArrow(spread, "point bigint, bits bigint").repartition("point")
    return met.sortWithinPartitions("point").mapInArrow(meet, "a bigint, b bigint").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most four bits;
    ``component_id`` is the smallest id among all documents connected by links.
    Equal fingerprints are compared once, however many documents have them. Texts
    of one to three words have a single shingle. NULL, empty and blank texts have
    fingerprint 0 and are linked like any other. Rows that share an id keep a
    row each; a NULL id is never the smallest unless nothing else is connected.
    Other columns are ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = smallest_members(link_fingerprints(distinct))
    known = distinct.join(roots, distinct["bits"] == roots["id"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    least = known.groupBy("root").agg(F.min("first").alias("component_id"))
    owner = known.join(least, "root").select("bits", "component_id")
    return marked.join(owner, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
