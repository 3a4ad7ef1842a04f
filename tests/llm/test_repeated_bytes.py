"""Comparison of texts that share an anchor; all texts are made up for the tests."""

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from bizlens.llm import byte_repeats, repeats

LENGTH, GRAM = 50, 24


@pytest.fixture
def answer(monkeypatch):
    """The comparison that runs on each bucket."""
    monkeypatch.setattr(repeats, "confirmed_windows", lambda docs, read, pack, answer, *rest: answer)
    kind = SimpleNamespace(dataType=SimpleNamespace(simpleString=lambda: "bigint"))
    return byte_repeats.remove_repeated_bytes(SimpleNamespace(schema={"doc_id": kind}), LENGTH, GRAM)


def _around_one_passage(count, sides):
    """Texts of 76 bytes around the same 24, so that each of their windows holds these."""
    draw = random.Random(4)
    side = lambda: bytes(draw.choices(b"abcdefgh", k=LENGTH - GRAM))
    before, after = [side() for _ in range(sides)], [side() for _ in range(sides)]
    return [draw.choice(before) + b"a passage that all share" + draw.choice(after) for _ in range(count)]


def _compare(answer, texts, owners):
    sizes = np.array([len(text) for text in texts], np.int32)
    anchors = np.full(len(texts), 7, np.uint64)
    return answer(anchors, np.array(owners, np.int64), sizes, np.frombuffer(b"".join(texts), np.uint8))


def _check(found, texts, owners):
    windows = range(len(texts[0]) - LENGTH + 1)
    smallest = {}
    for text, owner in zip(texts, owners):
        for at in windows:
            key = text[at : at + LENGTH]
            smallest[key] = min(owner, smallest.get(key, owner))
    want = {(i, at) for i, text in enumerate(texts) for at in windows if smallest[text[at : at + LENGTH]] < owners[i]}
    got = [(i, at) for i, first, many in zip(*(column.tolist() for column in found)) for at in range(first, first + many)]
    assert len(got) == len(want) and set(got) == want


def test_texts_with_one_anchor_are_compared_in_bounded_memory(answer):
    texts = _around_one_passage(40_000, 300)
    owners = [number * 7919 % 30_011 for number in range(len(texts))]
    tracemalloc.start()
    try:
        found = _compare(answer, texts, owners)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 200 << 20
    _check(found, texts, owners)


@pytest.mark.parametrize("shard", [60, 1_000, 20_000])
def test_shards_of_any_size_give_the_same_windows(answer, monkeypatch, shard):
    monkeypatch.setattr(byte_repeats, "SHARD_BYTES", shard)
    texts = _around_one_passage(300, 6) + [b"a" * 76] * 3 + [b"ab" * 38] * 2
    owners = [number * 31 % 97 for number in range(len(texts))]
    _check(_compare(answer, texts, owners), texts, owners)
