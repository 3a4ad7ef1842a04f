"""Short codes for embedding vectors.

A vector of integers is cut into equal parts, and each part is replaced by the
index of its nearest entry in a codebook of its own. Codebooks start as parts of
the first vectors and are moved to the means of the parts assigned to them.

The nearest entry is found by Orchard's search: every entry lists all entries by
their distance from it. A search looks through the list of the best entry so
far, jumps to the list of a better one as soon as it meets it, skips entries it
has seen, and stops where the list is beyond twice the distance still to beat:
the triangle inequality rules out the rest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.session import ensure_checkpoint_dir

#: List entries that each search looks at in one step.
STRIDE = 16


class NeighbourLists:
    """A codebook of integer vectors with, for each entry, all entries by distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        distances = np.square(entries[:, None] - entries[None]).sum(axis=2)
        order = np.argsort(distances, axis=1, kind="stable")
        # Room for a last step that reaches over the end of a list.
        self.order = np.pad(order, ((0, 0), (0, STRIDE)))
        self.distances = np.pad(np.take_along_axis(distances, order, axis=1), ((0, 0), (0, STRIDE)), constant_values=-1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point (the first of equally near ones) and its squared distance."""
        size = len(self.entries)
        # Distance and index in one number, so that equal distances go to the smaller index.
        best = np.square(points - self.entries[0]).sum(axis=1) * size
        seen = np.zeros((len(points), size), bool)
        seen[:, 0] = True
        place = np.zeros(len(points), np.int64)
        searching = np.arange(len(points))
        while len(searching):
            distance, entry = np.divmod(best[searching], size)
            ahead = place[searching, None] + np.arange(STRIDE)
            others, gaps = self.order[entry[:, None], ahead], self.distances[entry[:, None], ahead]
            within = (gaps >= 0) & (gaps <= 4 * distance[:, None])
            row, column = np.nonzero(within & ~seen[searching[:, None], others])
            point, other = searching[row], others[row, column]
            seen[point, other] = True
            found = np.full(within.shape, np.iinfo(np.int64).max)
            found[row, column] = np.square(points[point] - self.entries[other]).sum(axis=1) * size + other
            found = found.min(axis=1)
            better = found < best[searching]
            best[searching] = np.minimum(best[searching], found)
            place[searching] = np.where(better, 0, place[searching] + STRIDE)
            searching = searching[better | (within[:, -1] & (place[searching] < size))]
        distance, entry = np.divmod(best, size)
        return entry, distance


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _parts(column, length: int, parts: int, scale: int) -> np.ndarray:
    """Vectors as integers, by row, part and position within the part."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes != length).any():
        raise ValueError(f"Vectors have {length} components, but one has {sizes[sizes != length][0]}")
    values = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    return values.astype(np.int64).reshape(-1, parts, length // parts)


def fit_codebooks(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4, scale: int = 1024,
                  key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks by part, entry and position within the part; empty without usable vectors.

    They start as the vectors with the ``size`` smallest keys. Each round reads
    all vectors; its tasks return sums by part and entry, so that what reaches
    the session is as large as the codebooks.
    """
    usable = vectors.where(_usable(vector)).select(key, vector)
    first = usable.orderBy(F.col(key).asc_nulls_last(), vector).limit(size).toArrow()
    if not first.num_rows:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(first.column(vector)[0])
    if length % parts:
        raise ValueError(f"Vectors of {length} components can't be cut into {parts} equal parts")
    books = _parts(first.column(vector), length, parts, scale).swapaxes(0, 1)
    places = [f"s{place}" for place in range(length // parts)]

    def summed(lists):
        def run(batches):
            totals = np.zeros((parts, books.shape[1], len(places) + 1), np.int64)
            for batch in batches:
                points = _parts(batch.column(vector), length, parts, scale)
                for part, book in enumerate(lists):
                    entry, _ = book.nearest(points[:, part])
                    order = np.argsort(entry, kind="stable")
                    used, heads = np.unique(entry[order], return_index=True)
                    if len(used):
                        totals[part, used, 1:] += np.add.reduceat(points[order, part], heads)
                        totals[part, used, 0] += np.diff(np.append(heads, len(entry)))
            part, entry = np.nonzero(totals[:, :, 0])
            columns = [part, entry, *totals[part, entry].T]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["part", "entry", "n", *places])

        return run

    schema = ", ".join(f"{name} bigint" for name in ["part", "entry", "n", *places])
    for _ in range(rounds):
        sums = usable.select(vector).mapInArrow(summed([NeighbourLists(book) for book in books]), schema)
        sums = sums.groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in ["n", *places]]).toArrow()
        part, entry, n, *totals = (column.to_numpy() for column in sums.columns)
        books = books.copy()
        books[part, entry] = np.stack(totals, axis=1) // n[:, None]
    return books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 1024,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``label``, ``code`` (two hex digits a part) and ``error`` (squared distance) of usable vectors."""
    parts, size, width = books.shape
    lists = [NeighbourLists(book) for book in books] if size else []

    def encode(batches):
        for batch in filter(len, batches):
            points = _parts(batch.column(vector), parts * width, parts, scale)
            found = [book.nearest(points[:, part]) for part, book in enumerate(lists)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [codes[start : start + 2 * parts] for start in range(0, len(codes), 2 * parts)]
            error = pa.array(sum(distance for _, distance in found), pa.int64())
            columns = [batch.column(key), batch.column(label), pa.array(codes, pa.string()), error]
            yield pa.RecordBatch.from_arrays(columns, names=[key, label, "code", "error"])

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in (key, label)}
    schema = f"`{key}` {kinds[key]}, `{label}` {kinds[label]}, code string, error bigint"
    usable = vectors.where(_usable(vector)).select(key, label, vector)
    return usable.mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    Takes the columns ``vec_id``, ``embedding`` and ``label`` and ignores others.
    ``label_error`` is the error summed over all vectors with the same label,
    NULL being a label of its own. Vectors that are NULL or hold a NULL, NaN or
    infinite component are left out; without any other vector the result is
    empty. Repeated rows are coded, and count, as often as they occur. Vectors of
    different lengths are an error. Components must stay below 65,536 in size for
    their squared distances to fit into 64 bits. At most 256 entries a part.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    books = fit_codebooks(vectors, parts, size, rounds)
    coded = encode_vectors(vectors, books).checkpoint()
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(totals, coded["label"].eqNullSafe(totals["of"])).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
