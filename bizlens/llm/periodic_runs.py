"""Passages that repeat the same words over and over.

A run is a stretch of words that repeats with some period at least four times.
Each of its words therefore occurs at least four times in it. A text is cut at
every word that occurs less often, the pieces are cut again by their own
counts, and so on until nothing changes; ordinary prose falls apart this way.
What survives is scanned for words that equal the word one period later, for
every period that fits. A run is so long for its period that looking at evenly
spaced words finds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm import arrays

#: Repetitions and words that a run needs at least.
REPEATS = 4
LEAST_WORDS = 6


def word_numbers(data: np.ndarray, words: arrays.Runs) -> np.ndarray:
    """A number for each word of a batch; equal words have equal numbers."""
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    letters = data[arrays.byte_table(arrays.SPACES, inside=False)[data]]
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def surviving_words(numbers: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in runs, and the number of the piece that holds each.

    ``owner`` tells the text of each word; no piece reaches over its end.
    """
    place, piece = np.arange(len(numbers)), owner
    while len(place):
        keys = piece * (int(numbers.max()) + 1) + numbers[place]
        ordered = np.sort(keys)
        often = np.unique(ordered[REPEATS - 1 :][ordered[REPEATS - 1 :] == ordered[: len(ordered) - REPEATS + 1]])
        if not len(often):
            return place[:0], piece[:0]
        stays = often[np.minimum(np.searchsorted(often, keys), len(often) - 1)] == keys
        kept, before = place[stays], piece[stays]
        heads = np.concatenate([[True], (np.diff(kept) > 1) | (np.diff(before) != 0)])
        parts = np.cumsum(heads) - 1
        long = np.bincount(parts)[parts] >= LEAST_WORDS
        if long.all() and len(kept) == len(place):
            return kept, parts
        place, piece = kept[long], parts[long]
    return place, piece


def _common_length(sums: np.ndarray, one: np.ndarray, two: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
    """Words from ``one`` on that equal those from ``two`` on, or those before them; ``limit`` at most."""
    length = np.zeros(len(one), np.int64)
    for power in range(int(limit.max(initial=0)).bit_length() - 1, -1, -1):
        longer = length + (1 << power)
        some = np.flatnonzero(longer <= limit)
        size = longer[some]
        sides = [(side[some] - size, side[some]) if back else (side[some], side[some] + size) for side in (one, two)]
        same = some[arrays.span_hashes(sums, *sides[0]) == arrays.span_hashes(sums, *sides[1])]
        length[same] = longer[same]
    return length


def find_runs(numbers: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, by first word and period."""
    place, piece = surviving_words(numbers, owner)
    nothing = np.zeros(0, np.int64)
    if not len(place):
        return nothing, nothing, nothing
    words, total = numbers[place], len(place)
    sums = arrays.prefix_sums(words.astype(np.uint64) + np.uint64(1))
    bounds = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1], [True]]))
    first, stop = bounds[piece], bounds[piece + 1]
    longest = int(np.diff(bounds).max())
    # Period and end of a run already known at each word.
    known, known_stop = np.zeros(total, np.int64), np.zeros(total, np.int64)
    runs = [(nothing, nothing, nothing)]
    low = 1
    while low * REPEATS <= longest:
        high = min(2 * low, longest // REPEATS + 1)
        lags = np.arange(low, high)
        # A run holds so many words in a row that equal the one a period later.
        step = np.maximum(LEAST_WORDS - lags, (REPEATS - 1) * lags)
        counts = (total - 1) // step + 1
        lag = np.repeat(lags, counts)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts)) * np.repeat(step, counts)
        fits = at + lag < stop[at]
        at, lag = at[fits], lag[fits]
        # Within a known run, multiples of its period only find that run again.
        fresh = (words[at] == words[at + lag]) & ~((known_stop[at] > at + lag) & (lag % np.maximum(known[at], 1) == 0))
        at, lag = at[fresh], lag[fresh]
        before = _common_length(sums, at, at + lag, at - first[at], back=True)
        length = before + _common_length(sums, at, at + lag, stop[at] - at - lag, back=False) + lag
        found = np.unique(np.stack([at - before, length, lag])[:, length >= np.maximum(LEAST_WORDS, REPEATS * lag)], axis=1)
        runs.append(tuple(found))
        for start, size, period in found.T[np.argsort(-found[2])].tolist():
            known[start : start + size], known_stop[start : start + size] = period, start + size
        low *= 2
    start, length, period = (np.concatenate(column) for column in zip(*runs))
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A stretch found with a multiple of its period too counts once, with the smallest.
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])])[: len(start)]
    start, length, period = place[start[new]], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists ``start``, ``length`` and ``period`` of each run in words, by
    start and period. ``collapsed`` holds the words left, joined by one space,
    when each run is cut down to its first repetition. NULL, empty and blank texts
    have no runs and collapse to an empty text. Documents are handled one by one:
    repeated rows keep a row each, other columns are ignored, and an empty table
    gives an empty result.
    """
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                data, offsets = arrays.text_arrays(part.column("text"))
                words = arrays.Runs(data, offsets, arrays.byte_table(arrays.SPACES, inside=False))
                owner = np.repeat(np.arange(part.num_rows), words.counts)
                start, length, period = find_runs(word_numbers(data, words), owner)
                edge = np.zeros(len(owner) + 1, np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, start + length, -1)
                dropped = np.cumsum(edge)[:-1] > 0
                bounds = np.searchsorted(start, words.bounds)
                fields = [start - words.bounds[owner[start]], length, period]
                listed = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(field) for field in fields], fields=list(run_type.value_type))
                )
                texts = []
                for row, text in enumerate(part.column("text").to_pylist()):
                    left = (text or "").encode().split()
                    if bounds[row] < bounds[row + 1]:
                        left = [left[place] for place in np.flatnonzero(~dropped[words.bounds[row] : words.bounds[row + 1]])]
                    texts.append(b" ".join(left).decode())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), listed, pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text of every document.

    The longest run is the first of equally long ones; without runs its columns are NULL.
    """
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
