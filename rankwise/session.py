"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "rankwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and partition counts from runtime
    sizes, and the session time zone is UTC so that date boundaries of
    timestamps do not depend on the machine.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


PARTITION_BYTES = 16 * 2**20


@contextmanager
def enough_partitions(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Give the shuffles of what runs inside a partition per ``PARTITION_BYTES`` of input.

    A session's fixed number of partitions makes each one grow with the input, until
    sorting it no longer fits a task's memory and spills. A larger number that the
    session has stays; it has its own again afterwards.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), -(-n_bytes // PARTITION_BYTES))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of catalog tables, as configured for the session."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream progress and written intermediate results.

    Uses the ``spark.checkpoint.dir`` setting of the session (stable across
    sessions, unlike the per-application folder Spark creates inside it).
    Only when it is unset (as in local runs) a folder under the warehouse is
    used, and also set as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    fallback = f"{warehouse_root(spark)}/_checkpoints"
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(fallback)
    return fallback


def source_token(path: str) -> str:
    """Short stable token naming per-source state such as stream progress."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
