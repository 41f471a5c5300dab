"""Session helpers: the shared scratch folder and lineage cuts.

Intermediate tables, streaming checkpoints and warehouse folders of a run
live under the cluster's checkpoint directory (``spark.checkpoint.dir``),
which must be shared storage that every executor can reach. The library
reads that setting and never invents a machine-local one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises if the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on shared storage"
    )


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint directory for this run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Used where a result must be reproducible on task retry (surrogate ids)
    and by iterative jobs whose plans would otherwise grow every round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bring_copies_together(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one partition, ready to be grouped by all columns.

    Rows that seldom repeat are thus shuffled first. Grouping them where they
    are read saves nothing and fills a task's memory with all rows of its split.
    """
    return df.repartition(*df.columns)


@contextmanager
def temporary_copy(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df``, stored while the block runs and deleted after it.

    For rows about people, of which no copy may outlive its use.
    """
    spark = df.sparkSession
    folder = scratch_dir(spark, "copy")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def cluster_conf(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Session settings for large runs of these jobs.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions at run time; skew-join splitting covers hot keys (a hot
    song in the catalog lookup, a very busy listener in per-listener
    joins). Shuffle partitions start at about three per core, or enough for
    ~256 MB each when the input size is known, and AQE coalesces the rest.
    """
    partitions = 3 * total_cores
    if input_bytes:
        partitions = max(partitions, input_bytes // (256 << 20))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
