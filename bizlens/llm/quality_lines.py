"""Line-first quality rules for web text.

Every line is judged first: by its punctuation, by signs of navigation and by
boilerplate phrases. Lines that fail are removed; a document is then rejected
if it is short, repeats itself, or lost too much of its text with those lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bizlens.llm import arrays

#: Phrases (lower case) that mark a line as boilerplate of a web page.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign in to",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules.

    ``symbol_share``: symbols per word from which a line fails; ``shout_share``:
    share of '!' per word; ``bar_share``: share of '|' separators per word that
    marks navigation; ``phrase_share``: share of a line's words in boilerplate
    phrases from which it fails, so that a long text may mention one;
    ``min_words``: fewer words fail unless the line ends like a sentence;
    ``max_lost``: share of word characters a document may lose.
    ``min_document_words`` and ``max_repeat_percent`` reject whole documents.
    """

    symbol_share: float = 0.3
    shout_share: float = 0.5
    bar_share: float = 0.25
    phrase_share: float = 0.1
    min_words: int = 4
    max_lost: float = 0.5
    min_document_words: int = 20
    max_repeat_percent: int = 30


SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean"
)


def _measure(texts, rules: LineRules) -> tuple[dict[str, np.ndarray], list[str]]:
    """Counts and verdict of each text, and the text without its failing lines."""
    data, offsets = arrays.text_arrays(texts)
    words = arrays.Runs(data, offsets, arrays.byte_table(arrays.SPACES, inside=False))
    lines = arrays.Runs(data, offsets, arrays.byte_table(b"\n", inside=False))
    owner = np.repeat(np.arange(len(offsets) - 1), words.counts)
    sums = arrays.prefix_sums(arrays.byte_symbols(data))

    letters = np.concatenate([[0], np.cumsum(((data & 0xC0) != 0x80) & ~arrays.byte_table(arrays.SPACES)[data])])
    symbols = np.concatenate([[0], np.cumsum(arrays.byte_table(SYMBOLS)[data])])

    # Words in 8-word windows that the same text holds twice or more.
    windows = arrays.window_hashes(arrays.span_hashes(sums, words.starts, words.ends), REPEAT_WINDOW)
    fits = np.flatnonzero(arrays.starts_within(words.bounds, REPEAT_WINDOW))
    twice = fits[arrays.repeated(arrays.in_text(windows[fits], owner[fits]))]
    repeats = arrays.per_text(arrays.covered(twice, REPEAT_WINDOW, len(owner)), words.bounds)

    # Lines that hold a word, and those equal to an earlier one of the same text.
    first_word = np.searchsorted(words.starts, lines.starts)
    line_words = np.searchsorted(words.starts, lines.ends) - first_word
    line_owner = np.repeat(np.arange(len(offsets) - 1), lines.counts)
    filled = np.flatnonzero(line_words)
    same = arrays.in_text(arrays.span_hashes(sums, lines.starts[filled], lines.ends[filled]), line_owner[filled])
    earlier = np.ones(len(filled), bool)
    earlier[np.unique(same, return_index=True)[1]] = False
    duplicates = np.bincount(line_owner[filled[earlier]], minlength=len(offsets) - 1)

    # Line rules. The last byte of a line is that of its last word.
    count = np.maximum(line_words, 1)
    per_line = lambda total: total[lines.ends] - total[lines.starts]
    shouts, bars = (np.concatenate([[0], np.cumsum(data == ord(c))]) for c in "!|")
    bad = per_line(symbols) > rules.symbol_share * count
    bad |= per_line(shouts) > rules.shout_share * np.maximum(count, 3)
    bad |= per_line(bars) >= np.maximum(3, rules.bar_share * count)
    tail = np.zeros(len(lines.starts), np.uint8)
    tail[filled] = data[words.ends[first_word[filled] + line_words[filled] - 1] - 1]
    bad |= (line_words < rules.min_words) & ~arrays.byte_table(b".!?:;\"')")[tail]
    in_phrases = np.zeros(len(lines.starts), np.int64)
    lowered = data.tobytes().lower()
    for phrase in BOILERPLATE:
        at = lowered.find(phrase.encode())
        while at >= 0:
            line = np.searchsorted(lines.starts, at, "right") - 1
            if at + len(phrase) <= lines.ends[line]:
                in_phrases[line] += len(phrase.split())
            at = lowered.find(phrase.encode(), at + 1)
    bad |= (in_phrases > 0) & (in_phrases >= rules.phrase_share * line_words)
    bad &= line_words > 0

    word_chars = np.diff(letters[offsets])
    lost = np.bincount(line_owner[bad], weights=per_line(letters)[bad], minlength=len(offsets) - 1)
    failed = (words.counts < rules.min_document_words) | (100 * repeats > rules.max_repeat_percent * words.counts)
    out = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(symbols[offsets]),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeats,
        "base_failed": failed,
        "kept": ~failed & (lost <= rules.max_lost * word_chars),
    }
    clean = texts.to_pylist()
    for text in np.unique(line_owner[bad]):
        of_text = slice(lines.bounds[text], lines.bounds[text + 1])
        failing, end = bad[of_text], offsets[text + 1]
        starts, ends = lines.starts[of_text][failing], lines.ends[of_text][failing]
        # A line goes with its line break, the last one with the break before it; blank lines stay.
        pieces = zip([offsets[text], *np.minimum(ends + 1, end)], [*starts, end])
        left = b"".join(data[a:b].tobytes() for a, b in pieces)
        clean[text] = (left.removesuffix(b"\n") if ends[-1] == end else left).decode()
    return out, clean


def judge_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: its counts, its verdict and its text without failing lines.

    Reads ``doc_id`` and ``text``; other columns are ignored. A NULL or empty
    text has no words, fails, and keeps its NULL or empty clean text. Repeated
    rows are judged one by one; an empty table gives an empty result.
    """

    def judge(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                out, clean = _measure(part.column("text"), rules)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, out.values()), pa.array(clean, pa.string())],
                    names=["doc_id", *out, "clean_text"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, {MEASURES}, clean_text string")


def keep_clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with failing lines removed and ``n_chars`` counted anew.

    All columns and their order stay as they are; rejected documents go.
    """

    def keep(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                out, clean = _measure(part.column("text"), rules)
                columns = {name: part.column(name) for name in part.schema.names}
                columns["text"] = pa.array(clean, pa.string())
                if "n_chars" in columns:
                    lengths = [None if text is None else len(text) for text in clean]
                    columns["n_chars"] = pa.array(lengths, part.schema.field("n_chars").type)
                whole = pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
                yield whole.filter(pa.array(out["kept"]))

    return docs.mapInArrow(keep, docs.schema)
