"""Vector codes, periodic runs and fingerprint components against brute force; all texts and vectors are made up."""

import hashlib
import math
import random

import numpy as np
import pytest
import xxhash

from bizlens.llm import arrays, fingerprint_grid, periodic_runs, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def _coded(rows, parts=4, size=256, rounds=4):
    """Brute force: codes, errors and codebooks by comparing each part with every entry."""
    kept = [(i, [math.floor(1024 * x) for x in v], label) for i, v, label, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, kept[k][0] or 0, kept[k][1]))[:size]
    books = [[cut[k][p] for k in first] for p in range(parts)]
    gap = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    assign = lambda: [[min((gap(v[p], e), j) for j, e in enumerate(books[p])) for p in range(parts)] for v in cut]
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for j in range(len(books[p])):
                members = [v[p] for v, f in zip(cut, found) if f[p][1] == j]
                if members:
                    books[p][j] = [sum(column) // len(members) for column in zip(*members)]
    rows = [(i, label, "".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for (i, _, label), f in zip(kept, assign())]
    totals = {}
    for _, label, _, error in rows:
        totals[label] = totals.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(*row, totals[row[1]], digest) for row in rows]


@pytest.mark.parametrize("size", [5, 256])
def test_vector_codes_equal_brute_force(spark, size):
    draw = random.Random(size)
    rows = [(i, [draw.choice([draw.gauss(0, 1), 0.25, -0.5]) for _ in range(8)], draw.choice([1, 2, None]), "x") for i in range(400)]
    rows += [rows[3], rows[3], (7, [0.0] * 8, None, "x"), (None, [0.5] * 8, 3, "x")]
    odd = [(900, None, 1, "x"), (901, [None] + [0.0] * 7, 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [float("-inf")] * 8, 1, "x")]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows + odd, VECTORS).repartition(5), size=size).collect()
    key = lambda row: tuple((value is None, value) for value in row)
    # Components are stored in single precision.
    single = [(i, [float(np.float32(x)) for x in v], label, c) for i, v, label, c in rows]
    assert sorted(map(tuple, got), key=key) == sorted(_coded(single, size=size), key=key)


def test_vector_codes_of_no_usable_vectors(spark):
    rows = [(1, None, 1, "x"), (2, [float("nan")] * 4, 1, "x")]
    assert vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS)).count() == 0
    assert vector_codes.compress_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_neighbour_lists_find_the_first_of_equally_near_entries():
    draw = np.random.default_rng(3)
    for size in (1, 2, 40, 256):
        entries, points = draw.integers(-6, 6, (size, 3)), draw.integers(-8, 8, (500, 3))
        distances = np.square(points[:, None] - entries[None]).sum(axis=2)
        entry, distance = vector_codes.NeighbourLists(entries).nearest(points)
        assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def _runs(words):
    """Brute force: all stretches with smallest period q and at least four repetitions that can't grow."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(6, 4 * q) and i > start:
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _periodic_texts():
    draw = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a\t" * 5000, "a b " * 40 + "c " + "a b " * 40, "é 🎉 " * 9]
    block = [f"w{i}" for i in range(300)]
    texts.append(" ".join(["x", *block * 4, *block[:7], "y"]))
    pattern = "a"
    while len(pattern) < 1 << 13:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    texts.append(" ".join(pattern))  # Never repeats a stretch three times in a row.
    for size in [8, 20, 60, 200] * 60:
        words, letters = [], "abcdefgh"[: draw.randint(1, 8)]
        while len(words) < size:
            piece = [draw.choice(letters) for _ in range(draw.randint(1, 9))]
            words += piece * draw.choice([1, 1, 4, 6])
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return texts


def test_periodic_runs_equal_brute_force(spark):
    texts = _periodic_texts()
    rows = [(i, text, "extra") for i, text in enumerate(texts)] + [(None, "a " * 8, "extra"), (7, texts[7], "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    found = {}
    for row in got:
        runs = [tuple(r) for r in row.runs]
        text = texts[row.doc_id] if row.doc_id is not None else "a " * 8
        words = (text or "").split()
        if text not in found:
            found[text] = _runs(words) if len(words) < 9000 else None
        if row.doc_id == 10:
            assert runs == []
            continue
        assert runs == found[text], text
        gone = {place for s, n, q in runs for place in range(s + q, s + n)}
        assert row.collapsed == " ".join(word for place, word in enumerate(words) if place not in gone)
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0


def test_run_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c c c c c c c c"), (2, None)], "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in periodic_runs.run_digests(docs).collect()}
    assert got == {1: (2, 1, 8, 2, 4000, sha("1,8,2\n9,8,1\n"), sha("x a b c")), 2: (0, None, None, None, None, sha(""), sha(""))}


def test_one_word_repeated_a_million_times_takes_seconds():
    runs = periodic_runs.find_runs(np.zeros(1_000_000, np.int64), np.zeros(1_000_000, np.int64))
    assert [column.tolist() for column in runs] == [[0], [1_000_000], [1]]


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(bits):
    """Brute force: smallest place reachable through pairs that differ in at most four bits."""
    root = list(range(len(bits)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 4:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return [top(i) for i in range(len(bits))]


def test_fingerprint_components_equal_brute_force(spark):
    draw = random.Random(7)
    base = [f"Word{i}" for i in range(150)]
    texts = [None, "", " \t", "one", "one two", "ONE\x0btwo", "é 🎉 ß x y", "word " * 9]
    for _ in range(300):
        words = list(base)
        for place in draw.sample(range(150), draw.choice([0, 1, 2, 5])):
            words[place] = f"other{draw.randint(0, 3)}"
        texts.append(draw.choice([" ", "\n"]).join(words[: draw.choice([150, 150, 148, 20])]))
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, bits string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_grid.near_copies(docs.repartition(7)).collect()}
    bits = [_fingerprint(text) for text in texts]
    assert got == {i: (f"{b:016x}", c) for i, (b, c) in enumerate(zip(bits, _components(bits)))}
    assert len(set(bits)) > 50
    assert fingerprint_grid.near_copies(docs.where("false")).count() == 0


def test_fingerprints_in_crowds_and_chains_are_linked(spark):
    draw = random.Random(8)
    center = draw.getrandbits(64)
    bits = {center} | {center ^ sum(1 << place for place in draw.sample(range(64), 5)) for _ in range(400)}
    chain = draw.getrandbits(64)
    for _ in range(200):
        bits.add(chain)
        chain ^= sum(1 << place for place in draw.sample(range(64), 4))
    soft = draw.getrandbits(64)
    bits |= {soft ^ draw.getrandbits(9) for _ in range(400)}
    bits = sorted(bits)
    signed = [(b - (b >> 63 << 64),) for b in bits]
    links = fingerprint_grid.link_fingerprints(spark.createDataFrame(signed, "bits long")).collect()
    place = {b: i for i, (b,) in enumerate(signed)}
    assert len(links) < 60 * len(bits)
    root = fingerprint_grid._smallest_linked(*(np.array([place[r[side]] for r in links]) for side in (0, 1)), len(bits))
    assert root.tolist() == _components(bits)


def test_long_spans_of_a_doubling_pattern_have_different_hashes():
    pattern = "a"
    while len(pattern) < 2048:
        pattern += pattern.translate(str.maketrans("ab", "ba"))
    sums = arrays.prefix_sums(arrays.byte_symbols(np.frombuffer(pattern.encode(), np.uint8)))
    one, two = arrays.span_hashes(sums, np.array([0, 1024]), np.array([1024, 2048]))
    assert one != two
    text = np.frombuffer(b"abcabcab" * 3000, np.uint8)
    sums = arrays.prefix_sums(arrays.byte_symbols(text))
    starts = np.arange(0, 20000, 8)
    assert len(set(arrays.span_hashes(sums, starts, starts + 19).tolist())) == 1
