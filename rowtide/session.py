"""Where jobs keep their lake tables, checkpoints and lineage cuts.

Streaming checkpoints and intermediate tables must live on storage that every
executor and a restarted driver can reach.  The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session and never fall back to
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "(HDFS, S3, ...) that every executor can reach")
    return path.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/rowtide/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts lineage so that a lost executor recomputes from the written files,
    not from the whole upstream plan, and so that sampled range boundaries are
    fixed once.
    """
    path = new_job_dir(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
