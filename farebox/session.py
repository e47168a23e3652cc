"""Session helpers: the shared work folder and a local session for tests."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage that every executor can reach;
    jobs write their intermediate and output tables below it. A local session
    without the setting takes a folder below its warehouse; a cluster has to
    name one, as its machines share no folder by themselves.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_farebox_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, below the shared root."""
    return f"{checkpoint_root(spark)}/farebox/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and
    continue from the checkpoint.

    Used where an intermediate result is read by several branches, and
    between the rounds of iterative operators, so that plans do not grow and
    a lost executor does not force a recompute of every earlier step. The
    rows are persisted first, so the checkpoint is written from the computed
    blocks rather than by running the plan a second time; the blocks are
    released once the checkpoint exists.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    done = kept.checkpoint(eager=True)
    kept.unpersist()
    return done


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new work folder and continue from the files.

    For intermediate results as large as a growing table: compressed columns
    take a fraction of the space of a checkpoint, no copy is held in memory or
    spilled, and later steps read only the columns they use.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app: str = "farebox", cores: int | str = "*", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the jobs expect (UTC, AQE, no UI).

    ``checkpoint_dir`` is used only when the session has no checkpoint folder
    configured already.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", os.environ.get("FAREBOX_SHUFFLE_PARTITIONS", "8"))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir and not configured:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    checkpoint_root(spark)
    return spark
