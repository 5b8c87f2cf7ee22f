"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Render and parse zone-less times in UTC, the zone all play times are kept in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder. A cluster is refused one, as its
    executors would each write to a disk of their own.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="encore-checkpoints-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def store_once(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result under the checkpoint root and read it back: it is computed
    once, however many later steps use it, and outlives any executor."""
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
