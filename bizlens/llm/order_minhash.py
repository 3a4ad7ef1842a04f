"""Near-duplicate documents by order MinHash.

A sketch takes the few smallest hashes of a document's word shingles, each
labelled with its occurrence, and keeps them in the order of the text, so that
it agrees for texts that share shingles in the same order. Documents with an
equal sketch are compared with two others of its bucket, by an alignment of
their words within a band around the diagonal. One comparison for each document
comes first, as it settles most buckets. Where all leave several classes
in a bucket, as among pages of one template, its documents meet again on their
rarest shingles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm import arrays
from bizlens.operators.components import smallest_members
from bizlens.session import ensure_checkpoint_dir

SHINGLE = 5
#: Counters by which shingles are ordered from rare to common.
COUNTERS = 1 << 20
#: Counters of a text's words, by which most unlike pairs are told apart without their texts.
BINS = 64
_TOP = np.uint64((1 << 64) - 1)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.Runs(data, offsets, arrays.byte_table(arrays.SPACES, inside=False))
    return arrays.span_hashes(arrays.prefix_sums(arrays.byte_symbols(data)), words.starts, words.ends), words.bounds


def _labelled(shingles: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that differ between the occurrences of a shingle in one text."""
    again = np.flatnonzero(arrays.repeated(arrays.in_text(shingles, owner)))
    if len(again):
        order = np.lexsort((again, shingles[again], owner[again]))
        values, texts = shingles[again][order], owner[again][order]
        heads = np.concatenate([[True], (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])])
        place = np.arange(len(order))
        shingles = shingles.copy()
        shingles[again[order]] += (place - np.maximum.accumulate(np.where(heads, place, 0))).astype(np.uint64)
        shingles = arrays.mix(shingles)
        return shingles
    return arrays.mix(shingles)


def _text_shingles(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labelled shingles of all texts, the text each belongs to, and the number of words of each text."""
    words, bounds = _word_hashes(*arrays.text_arrays(texts))
    n_words = np.diff(bounds)
    owner = np.repeat(np.arange(len(n_words)), np.maximum(n_words - SHINGLE + 1, 0))
    if not len(owner):
        return np.zeros(0, np.uint64), owner, n_words
    fits = np.flatnonzero(arrays.starts_within(bounds, SHINGLE))
    return _labelled(arrays.window_hashes(words, SHINGLE)[fits], owner), owner, n_words


def sketch_count(least: float, kept: int, missed: float = 0.01) -> int:
    """Sketches needed so that about ``missed`` of the pairs just ``least`` similar share none.

    Changed words scattered over a text spoil the most shingles: one survives
    only if all its words do.
    """
    intact = least**SHINGLE
    equal = (intact / (2 - intact)) ** kept
    return 1 if equal >= 1 - missed else math.ceil(math.log(missed) / math.log(1 - equal))


def sketches(texts, count: int, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """``count`` sketches per text of ``kept`` shingles each, and the number of words.

    Texts with fewer than five words have sketches of 0.
    """
    values, owner, n_words = _text_shingles(texts)
    result = np.zeros((len(n_words), count), np.uint64)
    if not len(values):
        return result, n_words
    sizes = np.bincount(owner, minlength=len(n_words))
    filled = np.flatnonzero(sizes)
    sizes = sizes[filled]
    heads = np.cumsum(sizes) - sizes
    # Each drawn hash ends in its own place, so that the smallest one tells where it stands.
    low = np.uint64((1 << len(values).bit_length()) - 1)
    place = np.arange(len(values), dtype=np.uint64)
    factors = arrays.mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    drawn = np.empty_like(values)
    for number, factor in enumerate(factors):
        np.multiply(values, factor, out=drawn)
        drawn &= ~low
        drawn |= place
        places = np.zeros((len(filled), kept), np.int64)
        for rank in range(kept):
            places[:, rank] = np.minimum.reduceat(drawn, heads) & low
            drawn[places[:, rank]] |= ~low
        places.sort(axis=1)
        key = np.full(len(filled), number + 1, np.uint64)
        for rank in range(kept):
            key = arrays.mix(key * np.uint64(0x9E3779B97F4A7C15) + values[places[:, rank]])
        result[filled, number] = key
    return result, n_words


def edit_distance(a: list, b: list, band: int) -> int:
    """Words to insert, delete or replace between ``a`` and ``b``; more than ``band`` if it is larger.

    Only cells within ``band`` of the diagonal are computed. A column of them is
    kept as bits, one for each step up or down between neighbouring cells, so
    that a whole column takes a few integer operations.
    """
    if abs(len(a) - len(b)) > band:
        return band + 1
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = [None] * band + a[start:], [None] * band + b[start:]  # equal beginnings cost nothing
    places: dict = {}
    for place, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << place
    width = 2 * band + 2
    full, top = (1 << width) - 1, 1 << (width - 1)
    up, down, distance = full ^ ((1 << (width - band - 1)) - 1), 0, band
    for column, word in enumerate(b, 1):
        shift = column + band - width
        equal = places.get(word, 0)
        equal = (equal >> shift if shift > 0 else equal << -shift) & full
        flat = ((((equal & up) + up) ^ up) | equal | down) & full
        rises, falls = (down | ~(flat | up)) & full, flat & up
        below = column + band - len(a)
        if below <= 0:
            distance += not flat & top
        else:
            distance += bool(rises & top >> below) - bool(falls & top >> below)
        flat >>= 1
        up, down = (falls | ~(flat | rises)) & full, flat & rises
    return distance


def _shared(one: np.ndarray, two: np.ndarray) -> int:
    """How many values two arrays have in common, repeated ones counted as often as both have them."""
    values, place = np.unique(np.concatenate([one, two]), return_inverse=True)
    counts = [np.bincount(part, minlength=len(values)) for part in (place[: len(one)], place[len(one) :])]
    return int(np.minimum(*counts).sum())


def _alike(one: int, two: int, least: float) -> bool:
    """Whether texts of so many words can align with edits to ``1 - least`` of the longer one's words."""
    return abs(one - two) <= int((1 - least) * max(one, two) + 1e-9)


def _chained_edits(one: np.ndarray, two: np.ndarray, band: int) -> int:
    """Edits of one alignment that follows shared shingles in order: an upper bound of the distance."""
    _, at, to = np.intersect1d(arrays.window_hashes(one, SHINGLE), arrays.window_hashes(two, SHINGLE), return_indices=True)
    near = np.flatnonzero(np.abs(at - to) <= band)
    near = near[np.argsort(at[near])]
    at, to = at[near], to[near]
    rising = np.ones(len(to), bool)
    rising[1:] = to[1:] > np.maximum.accumulate(to)[:-1]
    at, to = at[rising], to[rising]
    if not len(at):
        return max(len(one), len(two))
    step, other = np.diff(at), np.diff(to)
    # Shingles that overlap on different diagonals only vouch for their first word.
    known = np.where((step == other) | (np.minimum(step, other) >= SHINGLE), SHINGLE, 1)
    between = np.maximum(np.maximum(step, other) - known, 0).sum()
    return int(between + max(at[0], to[0]) + max(len(one) - at[-1], len(two) - to[-1]) - SHINGLE)


def similar(a: str, b: str, least: float) -> bool:
    """Whether two texts align with edits to at most ``1 - least`` of the longer one's words.

    Bounds from shared words and shingles decide most pairs; the others are aligned.
    """
    words, bounds = _word_hashes(*arrays.text_arrays(pa.array([a, b])))
    one, two = words[: bounds[1]], words[bounds[1] :]
    longer = max(len(one), len(two))
    band = int((1 - least) * longer + 1e-9)
    if not _alike(len(one), len(two), least):
        return False
    if _chained_edits(one, two, band) <= band:
        return True
    # An edit changes at most one word and two pairs of neighbouring words.
    if longer - _shared(one, two) > band:
        return False
    if longer - 1 - _shared(arrays.window_hashes(one, 2), arrays.window_hashes(two, 2)) > 2 * band:
        return False
    return edit_distance(one.tolist(), two.tolist(), band) <= band


def _with_digest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a digest that equal texts share; NULL without words."""
    digest = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.md5("text"))
    return docs.select("doc_id", "text", digest.alias("digest"))


def _shared_buckets(docs: DataFrame, count: int, kept: int) -> DataFrame:
    """``key``, ``n_words`` and ``doc_id`` of the texts in buckets of two or more different texts.

    Equal texts appear once, under their smallest id. Most sketches occur only
    once, so buckets are sorted and cut down in one pass over a single shuffle.
    """

    def sketch(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                keys, n_words = sketches(part.column("text"), count, kept)
                row = np.repeat(np.flatnonzero(keys[:, 0]), count)
                columns = [pa.array(keys[keys[:, 0] != 0].view(np.int64).ravel()), part.column("hash").take(pa.array(row))]
                columns += [pa.array(n_words[row]), part.column("doc_id").take(pa.array(row))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "hash", "n_words", "doc_id"])

    def shared(batches):
        last, met = None, False  # The last text so far, and whether its bucket holds one before it.
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            keys, texts = rows.column("key").to_numpy(), rows.column("hash").to_numpy()
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])])
            rows, keys = rows.filter(pa.array(new)).combine_chunks(), keys[new]
            same = keys[1:] == keys[:-1]
            before = np.concatenate([[met], same])
            keep = before[:-1] | same
            last, met = rows.slice(len(keys) - 1).to_batches()[0], bool(before[-1])
            yield from rows.slice(0, len(keys) - 1).filter(pa.array(keep)).select(names).to_batches()
        if met:
            yield last.select(names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["key", "n_words", "doc_id"]
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("hash"))
    buckets = texts.mapInArrow(sketch, f"key bigint, hash bigint, n_words bigint, doc_id {id_type}")
    ordered = buckets.repartition("key").sortWithinPartitions("key", "hash", "doc_id")
    return ordered.mapInArrow(shared, f"key bigint, n_words bigint, doc_id {id_type}")


def _alike_lengths(one: str, two: str, least: float) -> Column:
    """``_alike`` for two columns with numbers of words."""
    return F.abs(F.col(one) - F.col(two)) <= F.floor(F.lit(1 - least) * F.greatest(one, two) + F.lit(1e-9))


def _met_firsts(buckets: DataFrame, least: float) -> DataFrame:
    """``a``, ``b`` and ``n``: in how many buckets document ``b`` meets ``a`` as the one with the smallest id.

    Only pairs count whose numbers of words allow the texts to be ``least`` similar.
    """
    by_id = Window.partitionBy("key").orderBy("doc_id", "n_words")
    met = buckets.withColumn("first", F.first(F.struct("doc_id", "n_words")).over(by_id))
    met = met.where(F.col("first.doc_id") != F.col("doc_id")).where(_alike_lengths("n_words", "first.n_words", least))
    return met.groupBy(F.col("first.doc_id").alias("a"), F.col("doc_id").alias("b")).agg(F.count("*").alias("n"))


def _nearest(met: DataFrame) -> DataFrame:
    """One pair for each document, with the first document it meets most often.

    The more sketches two texts share, the more alike they are.
    """
    most = met.groupBy("b").agg(F.min(F.struct((-F.col("n")).alias("order"), "a")).alias("most"))
    return most.select(F.col("most.a").alias("a"), "b")


def _profiles(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.bincount(rows * BINS + (words % np.uint64(BINS)).astype(np.int64), minlength=BINS * (len(bounds) - 1))
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, BINS)


def word_profiles(texts) -> np.ndarray:
    """For each text, how many of its words fall into each of ``BINS`` counters, 255 at most."""
    return _profiles(*_word_hashes(*arrays.text_arrays(texts)))


def fewest_edits(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """A lower bound of the edits between texts, from their profiles: an edit takes and adds one word at most."""
    surplus = one.astype(np.int16) - two
    return np.maximum(np.maximum(surplus, 0).sum(axis=1), np.maximum(-surplus, 0).sum(axis=1))


def _profiled(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``profile`` of the documents; the profile is NULL where an id has several texts."""

    def count(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                words, bounds = _word_hashes(*arrays.text_arrays(part.column("text")))
                profiles = pa.array([row.tobytes() for row in _profiles(words, bounds)], pa.binary())
                columns = [part.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), profiles]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "profile"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    profiles = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_words bigint, profile binary")
    single = F.when(F.count("*") == 1, F.first("profile")).alias("profile")
    return profiles.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), single)


def _with_class(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with the ``class_id`` of their documents."""
    known = rows.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return known.withColumn("class_id", F.coalesce("root", "doc_id")).drop("root")


def _neighbours(buckets: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs ``a``, ``b`` of different classes that are next to each other in a bucket ordered by length."""
    by_length = Window.partitionBy("key").orderBy("n_words", "doc_id")
    rows = buckets.join(classes.select("doc_id", "class_id"), "doc_id")
    rows = rows.withColumn("before", F.lag(F.struct("doc_id", "class_id", "n_words")).over(by_length))
    apart = rows.where(F.col("before.class_id") != F.col("class_id")).where(_alike_lengths("n_words", "before.n_words", least))
    return apart.select(F.col("before.doc_id").alias("a"), F.col("doc_id").alias("b"))


def _between_classes(buckets: DataFrame, met: DataFrame, compared: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs to compare: in each bucket, every document with the first and with its neighbour.

    ``classes`` has the class and the word profile of each document. Pairs within a
    class need no comparison, nor do those ``compared`` before and those whose
    profiles differ too much. Neighbours are next in length, which near copies
    almost share. Large groups meet in many buckets, so each pair is taken once
    before anything is joined to it.
    """
    pairs = met.select("a", "b").union(_neighbours(buckets, classes, least))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = pairs.join(compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    side = lambda name: classes.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("class_id", "n_words", "profile")])
    apart = pairs.join(side("b"), "b").join(side("a"), "a").where("class_id_a <> class_id_b")

    def near(batches):
        for batch in batches:
            known = batch.filter(pc.and_(batch.column("profile_a").is_valid(), batch.column("profile_b").is_valid()))
            yield batch.filter(pc.or_(batch.column("profile_a").is_null(), batch.column("profile_b").is_null())).select(["a", "b"])
            profiles = [np.frombuffer(b"".join(known.column(f"profile_{name}").to_pylist()), np.uint8) for name in "ab"]
            words = np.maximum(known.column("n_words_a").to_numpy(), known.column("n_words_b").to_numpy())
            edits = fewest_edits(*[side.reshape(-1, BINS) for side in profiles])
            yield known.filter(pa.array(edits <= ((1 - least) * words + 1e-9).astype(np.int64))).select(["a", "b"])

    id_type = buckets.schema["doc_id"].dataType.simpleString()
    return apart.mapInArrow(near, f"a {id_type}, b {id_type}")


def _unsettled(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of the documents in buckets of three or more that hold several classes."""
    rows = _with_class(buckets, roots)
    classes = [F.min("class_id").alias("least_class"), F.max("class_id").alias("last_class")]
    mixed = rows.groupBy("key").agg(F.count("*").alias("n"), *classes).where("n > 2 AND least_class <> last_class")
    return rows.join(mixed, "key", "left_semi").select("doc_id", "class_id").distinct()


def _crowding(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall into each of ``COUNTERS`` counters.

    Each task counts its own texts first. What reaches the session has the size
    of the counters, however many texts there are.
    """

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in arrays.slices(batch):
                values, _, _ = _text_shingles(part.column("text"))
                total += np.bincount((values % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    counted = texts.select("text").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    counted = counted.toArrow()
    crowding = np.zeros(COUNTERS, np.int64)
    crowding[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    return crowding


def _rare_pairs(texts: DataFrame, least: float) -> DataFrame:
    """Pairs of different classes that share one of their rarest shingles.

    Two texts whose shingles are ``least`` similar differ in at most ``1 - least``
    of either one's shingles. If all texts order their shingles alike, one more
    than that from the front must hold a common one. With rare shingles in front,
    text of a template brings no pages together unless it makes them similar. The
    order follows from counters that shingles share: a rare shingle may look
    common, which costs comparisons but loses nothing.
    """
    spark = texts.sparkSession
    crowding = spark.sparkContext.broadcast(_crowding(texts))
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for part in arrays.slices(batch):
                values, owner, _ = _text_shingles(part.column("text"))
                order = np.lexsort((values, crowding.value[(values % np.uint64(COUNTERS)).astype(np.int64)], owner))
                size = np.bincount(owner, minlength=part.num_rows)
                rank = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
                front = rank <= size[owner] - np.ceil(least * size[owner] - 1e-9)
                columns = [part.column(name).take(pa.array(owner[front])) for name in ("doc_id", "class_id")]
                columns = [pa.array(values[order][front].view(np.int64)), *columns, pa.array(size[owner[front]], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["shingle", "doc_id", "class_id", "size"])

    rows = texts.mapInArrow(cut, f"shingle bigint, doc_id {id_type}, class_id {id_type}, size bigint")
    classes = rows.groupBy("shingle", "class_id").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.count("*").alias("n"))
    front = rows.join(classes.where("n > 1").select("shingle"), "shingle", "left_semi").checkpoint()
    # Classes are matched before documents, so that members of one class never meet.
    classes = front.select("shingle", F.col("class_id").alias("class_b")).distinct()
    others = front.toDF("shingle", "b", "class_b", "size_b")
    met = front.join(classes, "shingle").where("class_id < class_b").join(others, ["shingle", "class_b"])
    met = met.where(F.least("size", "size_b") >= F.lit(least) * F.greatest("size", "size_b") - 1e-9)
    return met.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()


def _verified(docs: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` of document ids whose texts are similar."""

    def verify(batches):
        for batch in batches:
            sides = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())
            keep = [a is not None and b is not None and similar(a, b, least) for a, b in sides]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Many pairs can share their smaller id. It is joined last, when rows hold a
    # text, so that adaptive execution sees the real size of such a group.
    whole = docs.select("doc_id", "text")
    compared = pairs.join(whole.toDF("b", "text_b"), "b").join(whole.toDF("a", "text_a"), "a")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return compared.select("a", "b", "text_a", "text_b").mapInArrow(verify, f"a {id_type}, b {id_type}").distinct()


def near_duplicate_classes(docs: DataFrame, least: float = 0.8, count: int | None = None, kept: int = 2) -> DataFrame:
    """``doc_id``, ``copy_of`` and ``class_id`` of every document.

    ``copy_of`` is the smallest id with exactly the same text; ``class_id`` the
    smallest id among all documents connected by near-duplicate links. Exact
    copies are compared once. Texts without words, NULL included, are classes of
    their own; texts below five words have only exact copies. Rows that share an
    id are one document with several texts. ``count`` sketches are drawn from each
    text, by default as many as ``least`` needs.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    buckets = _shared_buckets(docs, count or sketch_count(least, kept), kept).checkpoint()
    # Most documents share no bucket; their texts are not shuffled again.
    members = buckets.select("doc_id").distinct()
    docs_met = docs.select("doc_id", "text").join(members, "doc_id", "left_semi").checkpoint()
    # A large group is mostly tied together by one link for each document. What
    # is then one class needs no more comparisons, however many buckets it shares.
    met = _met_firsts(buckets, least).checkpoint()
    nearest = _nearest(met).checkpoint()
    links = _verified(docs_met, nearest, least).checkpoint()
    classes = _with_class(_profiled(docs_met), smallest_members(links)).checkpoint()
    others = _between_classes(buckets, met, nearest, classes, least)
    roots = smallest_members(links.union(_verified(docs_met, others, least)))
    unsettled = _unsettled(buckets, roots).checkpoint()
    if not unsettled.isEmpty():
        left = docs_met.join(unsettled, "doc_id").checkpoint()
        roots = smallest_members(roots.union(_verified(left, _rare_pairs(left, least), least)))
    texts = _with_digest(docs).where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    classes = texts.join(roots, texts["doc_id"] == roots["id"], "left").select(
        "digest", F.col("doc_id").alias("copy_of"), F.coalesce("root", "doc_id").alias("class_id")
    )
    members = _with_digest(docs).select("doc_id", "digest").join(classes, "digest", "left")
    own = lambda column: F.coalesce(column, "doc_id").alias(column)
    return members.select("doc_id", own("copy_of"), own("class_id"))


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents without near duplicates, and the smallest id of each class of them."""
    dropped = near_duplicate_classes(docs, least).where("class_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
