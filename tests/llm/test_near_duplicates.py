"""Near copies that are hard to bring together; all texts are made up for the tests."""

import random

import pyarrow as pa

from bizlens.llm import order_minhash


def _changed(words, places):
    """A copy of ``words`` with another word at each of ``places``."""
    words = list(words)
    for place in places:
        words[place] += "changed"
    return words


def _split(spark, originals, copies, **options):
    """Numbers of the originals whose copy is in another class, and the number of classes."""
    rows = [(i, " ".join(words)) for i, words in enumerate(originals)]
    rows += [(1000 + i, " ".join(words)) for i, words in enumerate(copies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(docs, **options).collect()}
    return [i for i in range(len(originals)) if classes[i] != classes[1000 + i]], len(set(classes.values()))


def test_copies_among_pages_of_one_template_stay_together(spark):
    shell = [f"shell{i}" for i in range(152)]
    pages = [shell[:76] + [f"own{page}x{i}" for i in range(48)] + shell[76:] for page in range(100)]
    copies = [_changed(page, range(80, 120, 10)) for page in pages]
    assert _split(spark, pages, copies, count=8) == ([], 100)


def test_copies_with_a_fifth_of_their_words_changed_are_found(spark):
    draw = random.Random(2)
    texts = [[f"own{text}x{i}" for i in range(300)] for text in range(60)]
    split, _ = _split(spark, texts, [_changed(words, draw.sample(range(300), 60)) for words in texts])
    assert len(split) <= 2


def test_unlike_pages_around_one_passage_are_not_compared(spark, monkeypatch):
    passage = [f"shared{i}" for i in range(40)]
    pages = [passage + [f"own{page}x{i}" for i in range(80)] for page in range(60)]
    compared, verified = [], order_minhash._verified

    def counted(docs, pairs, least):
        compared.append(pairs.count())
        return verified(docs, pairs, least)

    monkeypatch.setattr(order_minhash, "_verified", counted)
    split, classes = _split(spark, pages, [_changed(page, [100]) for page in pages])
    assert (split, classes) == ([], 60)
    assert sum(compared) <= 4 * 60


def test_pairs_of_a_large_group_are_joined_once_not_in_each_bucket(spark, monkeypatch):
    text = [f"word{i}" for i in range(200)]
    joined, frame = [], type(spark.range(1))
    join = frame.join

    def counted(self, other, on=None, how=None):
        result = join(self, other, on, how)
        if how is None and any("profile" in name for name in result.columns):
            joined.append(result.count())
        return result

    monkeypatch.setattr(frame, "join", counted)
    split, classes = _split(spark, [_changed(text, [i]) for i in range(60)], [_changed(text, [60 + i]) for i in range(60)])
    assert (split, classes) == ([], 1)
    assert sum(joined) <= 10 * 120


def test_profiles_never_exceed_the_real_edits():
    draw = random.Random(3)
    for _ in range(100):
        text = [f"word{draw.randrange(40)}" for _ in range(draw.randrange(1, 600))]
        other = [word for word in text if draw.random() > 0.1]
        other = _changed(other, draw.sample(range(len(other)), len(other) // 10))
        one, two = order_minhash.word_profiles(pa.array([" ".join(text), " ".join(other)]))
        assert order_minhash.fewest_edits(one[None], two[None])[0] <= order_minhash.edit_distance(text, other, len(text))
