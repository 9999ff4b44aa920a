"""Session construction and the shared output folder.

Jobs that write tables, models or streaming checkpoints put them under one shared root.
The root is taken from the session: ``spark.hearth.outputDir`` when set, otherwise a
``hearth`` folder inside the session's checkpoint directory (``spark.checkpoint.dir``).
On a cluster that directory must be a shared file system (HDFS, S3, ...), never a
machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.hearth.outputDir"


def build_session(master: str | None = None, app_name: str = "hearth",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with settings that suit the library's jobs.

    Adaptive execution is on so shuffle partitions are coalesced and skewed joins split
    at run time; the session time zone is UTC because exam months are UTC months.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint directory the cluster names, if any.

    The setting comes first: it is the same in every session, while the context's own
    directory is a new folder inside it.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables, models and checkpoints that jobs write."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(
            "no output folder: set spark.checkpoint.dir (a shared folder on a cluster) "
            f"or {OUTPUT_DIR_CONF} before running jobs that write tables")
    return os.path.join(ckpt.rstrip("/"), "hearth")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's outputs; ``run`` defaults to a fresh unique name."""
    return os.path.join(output_root(spark), job, run or uuid.uuid4().hex[:16])


def input_key(base: str) -> str:
    """A short name for an input location, the same in every session."""
    return hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:16]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, failing clearly when the session has none."""
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before this job")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt
