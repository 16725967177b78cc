"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# paths written in each open block of intermediate_tables, the innermost last
_BLOCKS: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


def build_session(master: str = "local[*]", app: str = "remitflow", **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins at run time (small sides become broadcasts only after
    their measured size is below the threshold) and splits skewed shuffle
    partitions, which matters for the merchant account that receives a large
    share of all transfers.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment (a shared file
    system); a local session without one gets a fresh folder under the
    system temp directory so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; jobs cut lineage with checkpoint()"
            )
        configured = tempfile.mkdtemp(prefix="remitflow-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def intermediate_tables(spark: SparkSession):
    """Delete the tables that :func:`reliable_checkpoint` wrote in this block once it ends.

    Those to keep stay; inside another block, they belong to that one.
    """
    paths: list[str] = []
    outer = _BLOCKS.set((*_BLOCKS.get(), paths))
    try:
        yield
    finally:
        _BLOCKS.reset(outer)
        for name in paths:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def reliable_checkpoint(df, keep: bool = False):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` (a lost executor re-reads the
    table instead of recomputing earlier rounds) and, unlike it, gives the
    optimizer the real size of the data: a checkpointed plan keeps the size
    estimate of the plan it came from, which compounds over iterations. Inside
    :func:`intermediate_tables`, the table goes at the end of the block unless ``keep``.
    The shuffle files behind the table are deleted as soon as it is written; Spark
    else keeps them until the JVM of the driver collects garbage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    owners = _BLOCKS.get()[:-1] if keep else _BLOCKS.get()
    if owners:
        owners[-1].append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.parquet(path)
