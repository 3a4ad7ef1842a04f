"""Loading raw shop and workforce tables into typed, keyed tables.

For every table the load job

1. casts the raw columns to the declared schema (values are not trimmed or
   re-cased); a declared column the raw table lacks takes its declared default,
2. drops rows equal in every column to another row (``distinct``; partial
   aggregation collapses a large group of copies inside each task),
3. sends every row whose key is NULL or still repeated to quarantine,
4. writes the remaining rows as the typed table,
5. once all tables are written, flags loaded rows whose references match no
   loaded parent (orphans stay loaded and are listed in a report),
6. publishes the loaded tables under their names in the catalog.

Every run writes below a new folder and nothing is overwritten. The names
move to the new tables only after every table, quarantine and orphan report
has been written, so a load that fails half-way leaves the previous load in
place, and repeating a load replaces it by name.

Key conflicts are found from key counts, and orphans from distinct child
values without a parent; only those (usually few) keys are written as a table
and joined back to the rows. Spark plans that join by the table's real size.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.lookup import mark_keys
from bizlens.session import new_run_path
from bizlens.sources.catalog import point_table, with_defaults
from bizlens.sources.schemas import (
    PRIMARY_KEYS,
    SCHEMAS,
    SHOP_REFERENCES,
    WORKFORCE_REFERENCES,
    defaults_of,
)
from bizlens.sources.tables import SHOP_TABLES, WORKFORCE_TABLES, read_table


def typed(df: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """The declared columns, in declared order, cast to their declared types.

    A declared column the raw table lacks takes its declared default (NULL
    unless one is declared); extra raw columns are dropped.
    """
    return with_defaults(df, schema, defaults)


def _record(df: DataFrame):
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def flag_key_conflicts(deduped: DataFrame, keys) -> DataFrame:
    """Adds ``_bad``: true where the key is NULL or occurs in more than one row.

    Repeated keys are found from key counts alone; only they meet the rows
    (see ``mark_keys``).
    """
    keys = list(keys)
    repeated = (deduped.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*keys))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (mark_keys(deduped, repeated, keys, "_repeated")
            .withColumn("_bad", null_key | F.col("_repeated"))
            .select(*deduped.columns, "_bad"))


def flag_orphans(child: DataFrame, refs, parents: dict[str, DataFrame]) -> DataFrame:
    """Adds ``_missing``: the references of the row that match no parent (NULL if none).

    For each reference the distinct child values without a parent are found
    first (an anti join of distinct keys); only those values meet the child rows.
    """
    out = child
    names = []
    for i, (ccol, parent, pcol, none_values) in enumerate(refs):
        values = child.select(ccol).where(F.col(ccol).isNotNull())
        if none_values:
            values = values.where(~F.col(ccol).isin(list(none_values)))
        parent_keys = parents[parent].select(F.col(pcol).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        missing = values.distinct().join(parent_keys, F.col(ccol) == F.col("_pk"), "left_anti")
        out = mark_keys(out, missing, [ccol], f"_miss{i}")
        names.append(F.when(F.col(f"_miss{i}"), F.lit(f"{ccol}->{parent}.{pcol}")))
    missing_refs = F.concat_ws(",", *names)
    return (out.withColumn("_missing", F.when(missing_refs != "", missing_refs))
            .select(*child.columns, "_missing"))


def _in_parallel(fn, items):
    """Run ``fn`` on every item as concurrent Spark jobs; re-raise the first failure."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(items)))) as pool:
        for future in [pool.submit(fn, item) for item in items]:
            future.result()


def load_table(df: DataFrame, name: str, root: str) -> None:
    """Write the typed, de-duplicated rows with a unique key, and quarantine the rest."""
    keys = PRIMARY_KEYS[name]
    # The de-duplicated rows feed the key count, the loaded rows and the
    # quarantine; keeping them avoids repeating the distinct for each.
    deduped = typed(df, SCHEMAS[name], defaults_of(name)).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        flagged = flag_key_conflicts(deduped, keys)
        loaded = flagged.where(~F.col("_bad")).select(*deduped.columns)
        conflicts = flagged.where(F.col("_bad")).select(*deduped.columns)
        loaded.write.mode("errorifexists").parquet(f"{root}/{name}")
        (conflicts.select(F.to_json(F.struct(*[F.col(k) for k in keys])).alias("key_value"),
                          _record(conflicts).alias("record"))
         .write.mode("errorifexists").parquet(f"{root}/_quarantine/table_name={name}"))
    finally:
        deduped.unpersist()


def write_orphans(spark: SparkSession, name: str, refs, loaded: dict[str, DataFrame], root: str) -> None:
    """Write the loaded rows of ``name`` that miss a parent, with the references they miss."""
    if refs:
        flagged = flag_orphans(loaded[name], refs, loaded)
        orphans = flagged.where(F.col("_missing").isNotNull()).select(
            F.col("_missing").alias("missing_references"), _record(loaded[name]).alias("record"))
    else:
        orphans = spark.createDataFrame([], "missing_references string, record string")
    orphans.write.mode("errorifexists").parquet(f"{root}/_orphans/table_name={name}")


def load_tables(spark: SparkSession, raw: dict[str, DataFrame], references, root: str,
                publish: bool = False) -> DataFrame:
    """Load every table below ``root`` and return one summary row per table.

    ``references`` lists (child, column, parent, parent column, none values).
    Written: ``root/<table>`` (typed tables), ``root/_quarantine/table_name=<table>``
    and ``root/_orphans/table_name=<table>`` (row as JSON with its key or the
    references it misses); ``root`` must not hold an earlier load. With
    ``publish`` the catalog names then point at the loaded tables. Tables are
    independent until the reference check, so each phase runs the tables as
    concurrent Spark jobs.
    """
    _in_parallel(lambda name: load_table(raw[name], name, root), raw)
    loaded = {name: spark.read.parquet(f"{root}/{name}") for name in raw}
    by_child: dict[str, list] = {}
    for child, ccol, parent, pcol, none_values in references:
        by_child.setdefault(child, []).append((ccol, parent, pcol, tuple(none_values)))
    _in_parallel(lambda name: write_orphans(spark, name, by_child.get(name, []), loaded, root), raw)
    if publish:
        for name in raw:
            point_table(spark, name, f"{root}/{name}")
    return load_summary(spark, raw, root)


def load_summary(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Rows read, loaded, dropped as repeats, quarantined and orphaned, per table."""
    def tagged(df, name, tag):
        return df.select(F.lit(name).alias("table_name"), F.lit(tag).alias("tag"))

    parts = []
    for name, df in raw.items():
        parts += [tagged(df, name, "read"),
                  tagged(spark.read.parquet(f"{root}/{name}"), name, "loaded"),
                  tagged(spark.read.parquet(f"{root}/_quarantine/table_name={name}"), name, "conflict"),
                  tagged(spark.read.parquet(f"{root}/_orphans/table_name={name}"), name, "orphan")]
    counts = reduce(lambda a, b: a.unionByName(b), parts).groupBy("table_name").agg(
        *[F.count_if(F.col("tag") == t).alias(t) for t in ("read", "loaded", "conflict", "orphan")])
    return counts.select(
        "table_name", F.col("read").alias("rows_read"), F.col("loaded").alias("rows_loaded"),
        (F.col("read") - F.col("loaded") - F.col("conflict")).alias("repeated_rows_dropped"),
        F.col("conflict").alias("key_conflict_rows"), F.col("orphan").alias("orphan_rows"))


SHOP_LOAD_REFERENCES = tuple((c, cc, p, pc, ()) for c, cc, p, pc in SHOP_REFERENCES)


def shop_load_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the six shop tables; summary of rows read, loaded, dropped, quarantined and orphaned."""
    raw = {t: read_table(spark, base_dir, t) for t in SHOP_TABLES}
    return load_tables(spark, raw, SHOP_LOAD_REFERENCES, new_run_path(spark, "shop"), publish=True)


def workforce_load_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the five workforce tables; same summary as the shop load."""
    raw = {t: read_table(spark, base_dir, t) for t in WORKFORCE_TABLES}
    return load_tables(spark, raw, WORKFORCE_REFERENCES, new_run_path(spark, "workforce"), publish=True)


def _load_sql(tables, references) -> str:
    ctes, selects = [], []
    for t in tables:
        keys = PRIMARY_KEYS[t]
        on = " AND ".join(f"d.{k} = k.{k}" for k in keys)
        ctes += [f"d_{t} AS (SELECT DISTINCT * FROM {t})",
                 f"k_{t} AS (SELECT {', '.join(keys)}, count(*) AS c FROM d_{t} GROUP BY {', '.join(keys)})",
                 f"l_{t} AS (SELECT d.* FROM d_{t} d JOIN k_{t} k ON {on} WHERE k.c = 1)"]
    for t in tables:
        conds = []
        for child, ccol, parent, pcol, none_values in references:
            if child != t:
                continue
            extra = "".join(f" AND x.{ccol} <> {v!r}" for v in none_values)
            conds.append(f"(x.{ccol} IS NOT NULL{extra} AND NOT EXISTS "
                         f"(SELECT 1 FROM l_{parent} y WHERE y.{pcol} = x.{ccol}))")
        orphans = (f"(SELECT count(*) FROM l_{t} x WHERE {' OR '.join(conds)})" if conds else "0")
        selects.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
            f"(SELECT count(*) FROM l_{t}) AS rows_loaded, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM d_{t}) AS repeated_rows_dropped, "
            f"(SELECT count(*) FROM d_{t}) - (SELECT count(*) FROM l_{t}) AS key_conflict_rows, "
            f"CAST({orphans} AS BIGINT) AS orphan_rows")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


SHOP_LOAD_SQL = _load_sql(SHOP_TABLES, SHOP_LOAD_REFERENCES)
WORKFORCE_LOAD_SQL = _load_sql(WORKFORCE_TABLES, WORKFORCE_REFERENCES)
