"""The folder that Spark's driver and all executors share for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine (a ``local`` master) that names none gets a new
    temporary folder, registered as its checkpoint folder so that later calls
    agree. On a cluster a missing setting is an error: executors could not see
    files that another machine wrote to its own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return f"{shared_folder(spark)}/segmentflow/{job}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    Cuts the lineage: a lost executor then costs only the tasks it ran, and
    later steps that read the table twice don't compute it twice.
    """
    path = new_job_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
