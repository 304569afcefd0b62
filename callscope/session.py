"""Session settings and the shared working folder.

Jobs that store tables or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``.  Only a session on one machine may do
without: it gets a fresh local folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for scale: adaptive execution re-plans joins and coalesces or
# splits shuffle partitions at run time, and splits skewed join partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Broadcast only small build sides; larger ones shuffle.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app: str = "callscope", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    base = {**SCALE_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for k, v in {**base, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A session on one machine that names none gets a fresh local folder, kept
    for as long as the session lives. On a cluster the executors could not
    read such a folder, so there a missing setting is an error.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that the driver and all executors share "
                "(for example hdfs:///tmp/callscope) before the session starts."
            )
        path = tempfile.mkdtemp(prefix="callscope-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.removeprefix("file:")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job, inside the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a folder of its own in the shared folder and read it back.

    Later steps then read finished files: a lost executor costs only its own
    tasks, and nothing before this point runs again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
