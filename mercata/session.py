"""Spark session and checkpoint helpers.

Jobs never build their own session: they take the caller's.  ``local_session``
is for command-line runs and tests on one machine.  ``checkpoint_dir`` reads
``spark.checkpoint.dir`` from the session, so iterative jobs cut lineage in
the shared folder the cluster names.
"""

from __future__ import annotations

import gc
import os
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "mercata", extra: dict | None = None) -> SparkSession:
    """A local session with UTC time, AQE on and no web UI."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this session, set from ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder.  Only a local master may
    fall back to a fresh temporary folder, since all its tasks share one disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative jobs")
        configured = tempfile.mkdtemp(prefix="mercata-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and return it.

    Reliable checkpoints survive the loss of an executor, unlike local ones.
    The input is cached while the checkpoint is written, so it is computed
    once rather than once for the action and again for the files.  Spark
    deletes the files once no plan needs them any more; checkpoints that the
    caller makes keep the setting of the session.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    conf, clean = spark.sparkContext._jsc.sc().conf(), "spark.cleaner.referenceTracking.cleanCheckpoints"
    before = conf.get(clean, "false")
    conf.set(clean, "true")
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
        conf.set(clean, before)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints of finished steps.

    It does so once the Spark driver's JVM has collected the plans that made
    them, which may take half an hour; loops call this so that disks don't fill up.
    """
    gc.collect()
    for pause in (0.5, 0):  # the first collection only lets go of what the last job still held
        spark.sparkContext._jvm.System.gc()
        time.sleep(pause)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's intermediate tables, beside the checkpoints."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"{name}-{os.getpid()}-{os.urandom(4).hex()}")
    return path
