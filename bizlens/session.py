"""Session construction and the shared output folder.

Jobs that write tables need a folder every executor can reach. On a cluster
that is the folder named by ``spark.checkpoint.dir``; ``spark.bizlens.output.dir``
overrides it. Only a local-mode session without either setting gets a fresh
temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.bizlens.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "bizlens",
    shuffle_partitions: int | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    ``master`` and ``shuffle_partitions`` are left to the cluster's own
    settings unless given. On a large cluster the shuffle partition count
    should be generous (a few times the total cores, or more for very large
    shuffles): adaptive execution merges small partitions after each shuffle
    and splits skewed ones, but it never adds partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        base = tempfile.mkdtemp(prefix="bizlens-checkpoints-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables."""
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/") + "/bizlens-tables"
    return ensure_checkpoint_dir(spark).rstrip("/") + "/bizlens-tables"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared root, e.g. ``output_path(spark, 'shop', 'orders')``."""
    return "/".join([shared_root(spark), *parts])


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path below the shared root (for snapshots)."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written to a fresh folder and read back.

    This cuts its lineage, so that lost executors cost one step at most, and
    tells Spark its real size for planning what follows.
    """
    path = new_run_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
