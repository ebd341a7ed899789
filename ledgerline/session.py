"""Session helpers: a tuned SparkSession for command-line runs and the
shared folder used to cut long lineages."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000


def build_session(master: str = "local[*]", app: str = "ledgerline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Adaptive query execution re-plans joins at runtime (broadcasting a side
    only once its real size is known to be small) and splits skewed shuffle
    partitions, which the order-line feed needs because one variant holds a
    large share of all lines.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (spark.checkpoint.dir).

    Jobs that must cut lineage (numbering, iterative graph jobs) write there.
    The folder is set by whoever runs the session; it is never invented here.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the stored copy.

    A reliable checkpoint survives the loss of executors, unlike a
    local checkpoint, and pins results that must not be recomputed
    differently (for example rows placed by sampled range bounds).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(table: DataFrame, rows_each: int = 1) -> int:
    """Partitions for a shuffle of the stored ``table`` that give each task about ``ROWS_PER_TASK``
    rows, so that a task needs no more memory when the table grows. Partitions sized in bytes
    hold many more rows, since ids are compressed well. The count reads only file footers.
    ``rows_each`` tells how many rows each row of the table becomes after the shuffle."""
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() * rows_each / ROWS_PER_TASK))


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` in the session's warehouse folder, so earlier
    runs are never overwritten or removed."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/ledgerline/{job}/run-{uuid.uuid4().hex[:12]}"
