"""Intermediate tables in the folder that every executor can reach."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of `spark.checkpoint.dir`.

    A session on one machine that has none gets a new temporary folder; on a
    cluster a missing setting is an error, since executors share no local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rankwise-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    The result survives lost executors, has a short lineage, and tells the
    planner its true size, so joins broadcast it only when it is small.
    """
    path = f"{shared_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
