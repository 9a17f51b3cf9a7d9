"""Spark session defaults for tensio jobs.

On a cluster the session is usually created by the platform; ``configure``
only sets options that are still unset, so cluster settings always win.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Options every tensio job relies on: adaptive execution re-plans joins from
# measured shuffle sizes (broadcast only below the threshold, skew splitting
# above it) and coalesces the many small post-aggregation partitions.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults that are not already set on ``spark``."""
    for key, value in DEFAULTS.items():
        if key == "spark.ui.enabled":
            continue
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "tensio", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, the same one on every call.

    Staged intermediate tables are written below it, so on a cluster it must
    be shared storage that every executor reaches: Spark takes it from
    ``spark.checkpoint.dir``, and a cluster session without the setting is an
    error. Only a local-mode session (one machine: tests, laptop runs)
    without the setting gets a fresh folder under the system temporary
    directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark keeps its own subfolder of whatever it is given; giving it
        # that subfolder again would nest one level deeper on every call
        return current
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder: staged tables "
                               "are written there")
        path = tempfile.mkdtemp(prefix="tensio-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()
