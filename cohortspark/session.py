"""Session helpers: a local session for tests and tools, and shared-folder lookups."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.cohortspark.outputDir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "cohortspark") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder; raises if neither is set,
    since lineage cuts must land on storage every executor can read.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext and return it."""
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, given: str | None = None, source: str | None = None) -> str:
    """Where jobs write their tables: the argument, else ``spark.cohortspark.outputDir``,
    else a ``cohortspark`` folder in the session's warehouse. Without an explicit argument,
    outputs of different source folders go to separate subfolders, so models, stream
    checkpoints and tables built from one cohort are never mixed with another's."""
    if given:
        return given
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    base = conf or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "cohortspark")
    if source is None:
        return base
    import hashlib

    tag = hashlib.md5(source.rstrip("/").encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(source.rstrip("/")) or "source"
    return os.path.join(base, f"{name}-{tag}")


def materialize(df):
    """Compute ``df`` once for several downstream uses.

    With a shared checkpoint folder configured, the frame is checkpointed there (lineage
    is cut and the data survives executor loss). Otherwise it is persisted in memory and
    on disk, and lost blocks are recomputed from lineage.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf or spark.sparkContext.getCheckpointDir():
        ensure_checkpoint_dir(spark)
        # persisted first, the rows are computed once for both the count and the write
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)
