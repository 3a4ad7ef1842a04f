"""Suffix arrays and common prefixes against sorting on random texts."""

import random

import numpy as np

from bizlens.llm.suffix_array import common_prefixes, suffix_array


def _shared(one, two):
    return next((i for i, (x, y) in enumerate(zip(one, two)) if x != y), min(len(one), len(two)))


def test_random_texts():
    draw = random.Random(6)
    for trial in range(300):
        piece = bytes(draw.choices(range(1, 2 + trial % 5), k=draw.randint(1, 30)))
        text = bytes(draw.choices(range(1, 4), k=draw.randint(0, 40))) + piece * draw.randint(0, 6)
        order = suffix_array(np.frombuffer(text, np.uint8))
        want = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == want
        if text:
            lengths = common_prefixes(np.frombuffer(text, np.uint8), order)
            for before, place in zip(want, want[1:]):
                assert lengths[place] == _shared(text[before:], text[place:])
