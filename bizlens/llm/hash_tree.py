"""Placing rows into shards with a weighted hash tree of regions, racks and shards.

A row descends from the root: at each level every child draws a number from
the row's key and the child's name, divided by the child's weight, and the
smallest draw wins. A draw depends on nothing else, so changing the weight of
one subtree moves rows only into it or out of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A shard is its weight; racks and regions are tuples of what they hold.
Tree = float | tuple


def even_tree(regions: int = 4, racks: int = 3, shards: int = 2) -> Tree:
    """Regions of racks of shards, all of weight 1."""
    return (((1.0,) * shards,) * racks,) * regions


def add_region(tree: Tree, *weights: float) -> Tree:
    """The tree with one more region, of one rack; rows move only into it."""
    return (*tree, (tuple(weights),))


def weight(node: Tree) -> float:
    return sum(map(weight, node)) if isinstance(node, tuple) else node


def shard_count(node: Tree) -> int:
    return sum(map(shard_count, node)) if isinstance(node, tuple) else 1


def _draw(key: Column, name: str, rate: float) -> Column:
    """An exponential draw of the given rate: a child wins in proportion to its weight."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(rate)


def shard_of(key: Column, node: Tree, name: str = "", first: int = 0) -> Column:
    """Number of the shard that ``key`` falls into, counted through the tree from ``first``.

    Children of weight 0 get no rows. A NULL key is a key like any other.
    """
    if not isinstance(node, tuple):
        return F.lit(first)
    draws, below = [], []
    for number, child in enumerate(node):
        if weight(child) > 0:
            path = f"{name}/{number}"
            draws.append(F.struct(_draw(key, path, weight(child)).alias("draw"), F.lit(number).alias("child")))
            below.append((number, shard_of(key, child, path, first)))
        first += shard_count(child)
    if len(below) == 1:
        return below[0][1]
    winner = F.least(*draws)["child"]
    (number, shard), *others = below
    chosen = F.when(winner == number, shard)
    for number, shard in others:
        chosen = chosen.when(winner == number, shard)
    return chosen


def with_slots(placed: DataFrame, shard: str, key: str) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard.

    Each shard is cut into as many parts as there are shuffle partitions; rows
    are numbered within their part and moved up by the rows of the parts before,
    so that no task holds a whole shard.
    """
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.withColumn("_part", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(parts)))
    sizes = placed.groupBy(shard, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(shard, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(key))
    numbered = placed.withColumn("_row", within).join(offsets, [shard, "_part"])
    return numbered.withColumn("slot", F.col("_offset") + F.col("_row") - 1).drop("_part", "_row", "_offset")


def place_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Shard and slot of every document, and its shard in a ``grown`` tree.

    ``size`` is the UTF-8 length of the text plus 8 and ``text_crc32`` its
    checksum; NULL counts as the empty text. Only ``doc_id`` and ``text`` are
    read; repeated rows fall into the same shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), grown).cast("int").alias("grown_shard"),
    )
    return with_slots(placed, "shard", "doc_id")
