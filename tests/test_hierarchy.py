"""Hierarchies against a walk up every chain; all people are made up."""

import random

import pytest

from bizlens.operators.hierarchy import hierarchy


def _walked(parent):
    """Brute force: follow every chain until it ends or comes back."""
    parent = {i: p if p in parent and p else None for i, p in parent.items()}
    chains = {}
    for i in parent:
        chain, at = [], parent[i]
        while at is not None and at not in chain:
            chain.append(at)
            at = parent[at]
        chains[i] = chain
    looped = {i for i, chain in chains.items() if i in chain}
    out = {}
    for i, chain in chains.items():
        path = [i, *chain]
        level, top = next(((n, p) for n, p in enumerate(path) if p in looped or parent[p] is None))
        if top in looped:
            top = min(chains[top])
        out[i] = (level, top, i in looped, sum(i in chain for j, chain in chains.items() if j != i))
    return out


def _found(spark, pairs):
    rows = hierarchy(spark.createDataFrame(pairs, "person long, boss long"), "person", "boss").collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.level, r.top, r.in_loop, r.below) for r in rows}


@pytest.mark.parametrize("seed", [1, 3])
def test_random_hierarchies_with_loops(spark, seed):
    draw = random.Random(seed)
    size = 150
    # Mostly trees; some people report in circles, to nobody on file, or to themselves.
    parent = {i: draw.choice([draw.randint(1, i), draw.randint(1, size), None, 0, 999])
              if draw.random() < 0.2 * seed else draw.randint(1, max(1, i - 1)) for i in range(1, size + 1)}
    assert _found(spark, list(parent.items())) == _walked(parent)


def test_deep_chain_and_long_loop(spark):
    chain = [(i, i - 1) for i in range(1, 3001)]
    loop = [(5000 + i, 5000 + (i + 1) % 700) for i in range(700)] + [(6000, 5003), (6001, 6000)]
    got = _found(spark, chain + loop)
    assert got[3000] == (2999, 1, False, 0) and got[1] == (0, 1, False, 2999)
    assert got[5699] == (0, 5000, True, 701) and got[6001] == (2, 5000, False, 0) and got[6000] == (1, 5000, False, 1)


def test_one_boss_of_everybody_and_nobody_at_all(spark):
    got = _found(spark, [(1, None)] + [(i, 1) for i in range(2, 2000)] + [(5, 1)])
    assert got[1] == (0, 1, False, 1998) and got[1999] == (1, 1, False, 0)
    assert _found(spark, []) == {}
