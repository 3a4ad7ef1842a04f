"""Word passages that repeat across documents, by seed and extend.

Seeds are winnowed anchors that several documents hold. Each seed is extended
to the left and to the right, word by word, through every window of the wanted
length that contains it; extensions that agree with a smaller document are
kept, and touching ones join into maximal repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bizlens.llm import arrays, repeats

RESULT = "n_words bigint, n_removed bigint, kept_sha256 string, repeats array<struct<start:bigint,stop:bigint>>"
_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _read(texts: pa.RecordBatch):
    data, offsets = arrays.text_arrays(texts.column("text"))
    words = arrays.Runs(data, offsets, arrays.byte_table(arrays.SPACES, inside=False))
    sums = arrays.prefix_sums(arrays.byte_symbols(data))
    return arrays.span_hashes(sums, words.starts, words.ends), words.bounds, data


def remove_repeated_passages(docs: DataFrame, length: int = 50, seed: int = 16) -> DataFrame:
    """Find each word in a ``length``-word passage that also starts in a document with a smaller id.

    Returns per document: its words, the words so covered, the digest of the
    other words joined by single spaces, and the maximal repeats as word ranges.
    Words are split at ASCII white space. NULL and empty texts have no words; a
    NULL id ranks last; rows that share an id never cover each other.
    """

    def extend(part: repeats.Part, windows: repeats.Windows):
        """Every window that contains a shared seed, by the seed's hash and its own."""
        counts = windows.stop - windows.first
        places = repeats.expand(windows.first, counts)
        hashes = arrays.window_hashes(part.symbols, length)[places]
        anchors = np.repeat(windows.anchors, counts)
        return places, np.ones(len(places), np.int64), anchors, hashes, np.full(len(places), 8), hashes.view(np.uint8)

    def answer(anchors, owners, sizes, data):
        windows = data.view(np.uint64)
        order = np.lexsort((owners, windows, anchors))
        new = np.ones(len(order), bool)
        new[1:] = (windows[order][1:] != windows[order][:-1]) | (anchors[order][1:] != anchors[order][:-1])
        smallest = owners[order][new][np.cumsum(new) - 1] if len(order) else owners
        later = order[owners[order] > smallest]
        return later, np.zeros(len(later), np.int64), np.ones(len(later), np.int64)

    def finish(marked) -> pa.Table:
        rows = []
        ids = []
        for part, starts in marked:
            gone = arrays.covered(np.flatnonzero(starts), length, len(starts))
            ids.append(part.texts.column("doc_id"))
            removed = arrays.per_text(gone, part.bounds)
            for number, text in enumerate(part.texts.column("text").to_pylist()):
                words, spans = (text or "").encode().split(), []
                total = len(words)
                if removed[number]:
                    covered = gone[part.bounds[number] : part.bounds[number + 1]]
                    words = [words[at] for at in np.flatnonzero(~covered).tolist()]
                    first, count = repeats.ranges(np.flatnonzero(covered))
                    spans = [{"start": a, "stop": a + n} for a, n in zip(first.tolist(), count.tolist())]
                rows.append((total, int(removed[number]), hashlib.sha256(b" ".join(words)).hexdigest(), spans))
        columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), _SPAN))
        names = ["doc_id", "n_words", "n_removed", "kept_sha256", "repeats"]
        return pa.table([pa.chunked_array(ids), *(pa.array(values, kind) for values, kind in columns)], names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return repeats.confirmed_windows(docs, _read, extend, answer, finish, f"doc_id {id_type}, {RESULT}", length, seed)
