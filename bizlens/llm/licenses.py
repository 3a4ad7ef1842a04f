"""Licence notices in documents, found with a suffix automaton over licence words.

One automaton accepts every run of words of every template. Documents stream
through it word by word, which gives the longest template run ending at each
word. Long runs are chained into spans that cover a template, gaps allowed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bizlens.llm import arrays

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short licence notices as they stand in published works, by label.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "cc-by-4.0": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ),
    "cc-by-nc-4.0": ("Licensed under CC BY-NC 4.0.",),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction",
    ),
}

_WORD_BYTES = bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Columns that ``find_licenses`` returns after ``doc_id``.
RESULT = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "score double, spans array<struct<label:string,start:bigint,stop:bigint,coverage:double>>"
)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[arrays.Runs, np.ndarray]:
    """Words of lower-cased texts (letters, digits and all non-ASCII), with their hashes."""
    data = _LOWER[data]
    words = arrays.Runs(data, offsets, arrays.byte_table(_WORD_BYTES))
    return words, arrays.span_hashes(arrays.prefix_sums(arrays.byte_symbols(data)), words.starts, words.ends)


def _hashes(text: str) -> np.ndarray:
    return words_of(*arrays.text_arrays(pa.array([text])))[1]


@dataclass
class State:
    """A class of word runs that end at the same places of the templates."""

    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: Last word of the run in each template that holds it.
    ends: dict[int, int] = field(default_factory=dict)


class TemplateAutomaton:
    """Generalised suffix automaton of word-id sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [State(0)]
        for template, sequence in enumerate(sequences):
            last = 0
            for position, word in enumerate(sequence):
                last = self._extend(last, word)
                self.states[last].ends.setdefault(template, position)
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            for template, end in state.ends.items():
                self.states[state.link].ends.setdefault(template, end)

    def _split(self, source: int, word: int) -> int:
        """The state of exactly the run ``source`` + ``word``, cut from a longer class if needed."""
        states = self.states
        target = states[source].next[word]
        if states[target].length == states[source].length + 1:
            return target
        states.append(State(states[source].length + 1, states[target].link, dict(states[target].next)))
        copy = len(states) - 1
        states[target].link = copy
        while source >= 0 and states[source].next.get(word) == target:
            states[source].next[word] = copy
            source = states[source].link
        return copy

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].next:
            return self._split(last, word)
        states.append(State(states[last].length + 1, 0))
        new = len(states) - 1
        while last >= 0 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last >= 0:
            states[new].link = self._split(last, word)
        return new

    def longest_matches(self, words: list[int], least: int):
        """Yield (last word, length, state) of each match that cannot grow, if ``least`` long."""
        states, at, length = self.states, 0, 0
        for position, word in enumerate(words):
            if word not in states[at].next:
                if length >= least:
                    yield position - 1, length, states[at]
                while at and word not in states[at].next:
                    at = states[at].link
                    length = states[at].length
                if word not in states[at].next:
                    continue
            at = states[at].next[word]
            length += 1
        if length >= least:
            yield len(words) - 1, length, states[at]


class LicenseScanner:
    """Finds phrases and template spans in batches of texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, tuple], min_match: int, min_coverage: float, max_gap: int):
        self.min_match, self.min_coverage, self.max_gap = min_match, min_coverage, max_gap
        self.labels = [label for label, texts in templates.items() for _ in texts]
        hashed = [_hashes(text) for texts in templates.values() for text in texts]
        named = {phrase: _hashes(phrase) for phrase in phrases}
        self.vocabulary = np.unique(np.concatenate([*hashed, *named.values()]))
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.vocabulary >> np.uint64(48)] = True
        ids = lambda h: np.searchsorted(self.vocabulary, h).tolist()
        self.lengths = [len(h) for h in hashed]
        self.phrases = [(phrases[phrase], ids(h)) for phrase, h in named.items()]
        self.automaton = TemplateAutomaton([ids(h) for h in hashed])

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary ids; -1 for all other words."""
        ids = np.full(len(hashes), -1, np.int32)
        maybe = np.flatnonzero(self.likely[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes[maybe]
        ids[maybe[known]] = at[known]
        return ids

    def spans(self, words: list[int], offset: int) -> list[tuple[str, int, int, float]]:
        """Chain the long matches of one run of known words into template spans."""
        chains: dict[int, list[list[int]]] = {}
        for last, length, state in self.automaton.longest_matches(words, self.min_match):
            for template, end in state.ends.items():
                open_chains = chains.setdefault(template, [])
                start, begin = last - length + 1, end - length + 1
                if open_chains:
                    first, stop, upto, covered = open_chains[-1]
                    fresh = min(length, end - upto, last - stop)
                    if fresh > 0 and begin - upto <= self.max_gap and start - stop <= self.max_gap:
                        open_chains[-1] = [first, last, end, covered + fresh]
                        continue
                open_chains.append([start, last, end, length])
        return [
            (self.labels[template], offset + first, offset + last + 1, covered / self.lengths[template])
            for template, found in chains.items()
            for first, last, _, covered in found
            if covered >= self.min_coverage * self.lengths[template]
        ]

    def scan(self, texts) -> tuple[np.ndarray, dict[int, list], dict[int, list]]:
        """Word counts, and by text index its phrase places and its template spans."""
        words, hashes = words_of(*arrays.text_arrays(texts))
        ids = self.word_ids(hashes)
        owner = lambda word: int(np.searchsorted(words.bounds, word, "right")) - 1
        places: dict[int, list] = {}
        for label, phrase in self.phrases:
            at = np.flatnonzero(ids[: max(0, len(ids) - len(phrase) + 1)] == phrase[0])
            for step, word in enumerate(phrase):
                at = at[ids[at + step] == word]
            for word in at.tolist():
                text = owner(word)
                if word + len(phrase) <= words.bounds[text + 1]:
                    places.setdefault(text, []).append((word - int(words.bounds[text]), label))
        # Runs of known words with gaps of at most max_gap; only they can hold a span.
        known = np.flatnonzero(ids >= 0)
        text_of = np.searchsorted(words.bounds, known, "right")
        cut = np.flatnonzero((np.diff(known) > self.max_gap) | (np.diff(text_of) > 0)) + 1
        firsts, lasts = np.concatenate([[0], cut]), np.concatenate([cut, [len(known)]])
        long = np.flatnonzero(lasts - firsts >= self.min_match)
        spans: dict[int, list] = {}
        for first, last in zip(known[firsts[long]].tolist(), known[lasts[long] - 1].tolist()) if len(known) else ():
            text = owner(first)
            if found := self.spans(ids[first : last + 1].tolist(), first - int(words.bounds[text])):
                spans.setdefault(text, []).extend(found)
        return words.counts, places, spans


def find_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, tuple] = TEMPLATES,
    min_match: int = 4,
    min_coverage: float = 0.8,
    max_gap: int = 2,
) -> DataFrame:
    """Phrase places, template spans and labels of every document.

    A span lists its label, first word, end word and the share of the template
    that it covers. ``score`` is the largest share; a stated phrase counts as 1.
    NULL and empty texts have no words, places or labels (empty strings) and
    score 0. Only ``doc_id`` and ``text`` are read; repeated rows are kept.
    """

    def scan(batches):
        scanner = LicenseScanner(phrases, templates, min_match, min_coverage, max_gap)
        for batch in batches:
            for part in arrays.slices(batch):
                counts, places, spans = scanner.scan(part.column("text"))
                rows = []
                for text, n_words in enumerate(counts.tolist()):
                    at, found = places.get(text, []), sorted(spans.get(text, []), key=lambda s: s[1:3])
                    named = {label for _, label in at}
                    rows.append({
                        "n_words": n_words,
                        "n_base": len(at),
                        "first_word": min(at)[0] if at else None,
                        "last_word": max(at)[0] if at else None,
                        "base_labels": ",".join(sorted(named)),
                        "labels": ",".join(sorted(named | {span[0] for span in found})),
                        "score": 1.0 if at else min(1.0, max((span[3] for span in found), default=0.0)),
                        "spans": [dict(zip(("label", "start", "stop", "coverage"), span)) for span in found],
                    })
                span_type = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("coverage", pa.float64())])
                types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span_type)]
                columns = [pa.array([row[name] for row in rows], kind) for name, kind in zip(rows[0], types)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", *rows[0]])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, {RESULT}")
