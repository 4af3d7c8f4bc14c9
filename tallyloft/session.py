"""Session settings the jobs rely on, and the shared work folder.

Jobs never pick a machine-local folder: anything they persist goes under the
folder the cluster names in ``spark.checkpoint.dir`` (or an explicit path).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job expects. ANSI mode makes bad casts and decimal overflow
#: fail instead of silently producing NULL; AQE re-plans joins at run time
#: (broadcast when a side is measured small, split skewed partitions).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "tallyloft",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named in ``spark.checkpoint.dir``.

    Raises if the setting is absent: callers that run outside a cluster (tests)
    must set it first with :func:`ensure_checkpoint_dir`.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that persist "
                           "state need a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only if unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = fallback
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")
