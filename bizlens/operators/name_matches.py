"""Records that stand for the same thing under slightly different spellings.

Texts at most two edits apart agree on all but two pieces, wherever they are cut.
Each text is cut into equal pieces and filed under every choice of all but two
of them. A longer or shifted text is looked up under the same pieces at the
places to which its edits may have moved them. So no pair within two edits is
missed, and only texts that share most of their letters are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.operators.components import smallest_members
from bizlens.session import stored

EDITS = 2
#: Shift of the text between the two edited pieces and behind them. The reverse
#: of a shift needs no entry, as both texts of a pair are looked up.
SHIFTS = ((0, 0), (1, 0), (0, 1), (1, 1), (0, 2), (1, 2), (2, 2))


def _filed(texts: DataFrame, pieces: int, shifts) -> DataFrame:
    """``id`` and ``key`` of each text under every choice of two edited pieces."""
    cases = [F.struct(*(F.lit(v).alias(n) for n, v in zip(("a", "b", "middle", "behind"), (*pair, *shift))))
             for pair in combinations(range(pieces), EDITS) for shift in shifts]
    cut = lambda piece: f"({piece}) * size div {pieces}"
    between = lambda start, end, shift: f"substring(text, cast({start} + {shift} + 1 AS int), cast({end} - {start} AS int))"
    key = (f"xxhash64(a, b, size, {between('0', cut('a'), '0')}, {between(cut('a + 1'), cut('b'), 'middle')}, "
           f"{between(cut('b + 1'), 'size', 'behind')})")
    return (texts.select("id", "text", F.inline(F.array(*cases)))
            .withColumn("size", F.length("text") - F.col("behind")).where("size >= 0")
            .select("id", F.expr(key).alias("key")))


def close_texts(texts: DataFrame, pieces: int = 6) -> DataFrame:
    """``a`` and ``b``: ids of all pairs of distinct texts at most two inserted, deleted or replaced characters apart.

    ``texts`` has ``id`` and ``text``. More ``pieces`` mean more keys, of which
    each stands for a larger part of the text and meets fewer others.
    """
    index = _filed(texts, pieces, SHIFTS[:1]).withColumnRenamed("id", "other")
    met = (_filed(texts, pieces, SHIFTS).join(index, "key").where("id <> other")
           .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    return (met.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .where(F.levenshtein("text_a", "text_b", EDITS) >= 0).select("a", "b"))


def matching_records(records: DataFrame, key: str, columns: list[str], pieces: int = 6) -> DataFrame:
    """The records that match another, with ``group_id`` and ``group_size``.

    A record's text is its ``columns`` joined by spaces, NULL as empty text and
    A to Z as a to z. Records match when at most two edits turn one text into the
    other; matches of matches belong to the same group. ``group_id`` is the
    smallest ``key`` in it. Equal texts are compared once, however often they occur.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    joined = F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    text = F.translate(joined, capitals, capitals.lower())
    texts = stored(records.select(text.alias("text")).distinct().select(F.monotonically_increasing_id().alias("id"), "text"), "matches")
    roots = smallest_members(close_texts(texts, pieces))
    grouped = texts.join(roots, "id", "left").select("text", F.coalesce("root", "id").alias("_group"))
    placed = records.withColumn("_text", text).join(grouped.withColumnRenamed("text", "_text"), "_text").drop("_text")
    sizes = placed.groupBy("_group").agg(F.min(key).alias("group_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return placed.join(sizes, "_group").drop("_group")
