"""SparkSession construction with settings suited to the cohort jobs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "strandline", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with AQE on, the UI off and UTC time.

    On a cluster pass ``master=None`` so that the submitted master is used and
    size ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    builder = SparkSession.builder.appName(app_name)
    conf = {}
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode the driver JVM runs every task; give it room.
            conf["spark.driver.memory"] = os.environ.get("STRANDLINE_DRIVER_MEMORY", "16g")
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting a private one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as is.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="strandline-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A path not yet in use under the checkpoint location, for tables that a job writes."""
    return f"{ensure_checkpoint_dir(spark).removeprefix('file:').rstrip('/')}/{name}-{uuid.uuid4().hex}"


def spread(df, *keys):
    """Rows dealt evenly over all shuffle partitions, or by ``keys``, for steps that work long on few bytes.

    Partitions are otherwise joined by size, which would leave such a step to a few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def tasks_for(df, rows: int) -> int:
    """The usual number of shuffle partitions, or more where ``df`` would give each of them over ``rows`` rows."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows))


def stage_table(df, name: str):
    """Write ``df`` as Parquet under the checkpoint folder and return a DataFrame over it.

    Used between stages of a run: later stages read the stored table instead of
    recomputing its lineage, and a lost executor costs only a re-read.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def land_table(df, path: str, *partitions: str):
    """Write ``df`` as Parquet under the new folder ``path``, and return the table read back from it.

    With ``partitions``, rows of one partition meet in few files: a rebalancing shuffle joins small
    partitions and splits large ones. Partition values keep their types, so sample "007" stays text.
    """
    if partitions:
        df.hint("rebalance", *partitions).write.partitionBy(*partitions).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def land_checked(df, path: str):
    """Land records of batches and samples apart by their ``reason``: accepted (null) or quarantined.

    One pass writes both, under status=accepted and status=quarantined; the whole table is returned
    with its ``status``, and a filter on that reads only the folders it needs.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    return land_table(df.withColumn("status", status), path, "status", "batch", "sample")
