"""Records matched by spelling against all pairs; names are made up for the test."""

import random

from bizlens.operators import name_matches


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _edited(rng, text):
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "x", "é"]) + text[at + rng.randrange(2):]
    return text


def test_no_pair_within_two_edits_is_missed(spark):
    rng = random.Random(5)
    texts = {"", "a", "ab", "abc", "xyz"}
    for _ in range(60):
        base = "".join(rng.choice("abc 🎉") for _ in range(rng.randrange(1, 30)))
        texts |= {_edited(rng, base) for _ in range(6)}
    texts = sorted(texts)
    want = {(i, j) for i, a in enumerate(texts) for j, b in enumerate(texts) if i < j and _distance(a, b) <= 2}
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for pieces in (3, 6):
        assert {tuple(r) for r in name_matches.close_texts(df, pieces).collect()} == want


def test_groups_reach_over_several_matches_and_equal_texts(spark):
    rows = [("c", "Alfreds", "Berlin"), ("b", "ALFRED", "Berlin"), ("a", "lfrd", "Berlin"), ("d", "Other", None), ("e", "Other", ""), ("f", "Single house", "Rome")]
    found = name_matches.matching_records(spark.createDataFrame(rows, "id string, name string, city string"), "id", ["name", "city"])
    assert {r.id: (r.group_id, r.group_size) for r in found.collect()} == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}
    assert name_matches.matching_records(found.where("false").select("id", "name", "city"), "id", ["name", "city"]).count() == 0
