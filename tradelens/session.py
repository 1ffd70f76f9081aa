"""Session helpers: sensible defaults and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job relies on. Adaptive execution re-plans joins and
#: coalesces shuffle partitions from runtime sizes; ANSI mode stays on, so
#: operators use try_divide / try_cast where a value may be undefined.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "tradelens",
                shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with the library's defaults applied.

    On a cluster, ``master`` stays None and the launcher decides. Extra
    settings are passed as keyword arguments with dots replaced by ``__``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder that jobs write working tables and stream state to.

    It is the cluster's ``spark.checkpoint.dir``; when that is unset, the
    session's warehouse folder. On a cluster a warehouse on the local disk is
    refused, as executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        alone = spark.sparkContext.master.split("[")[0] == "local"
        if not alone and (root.startswith("file:") or root.startswith("/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's reliable checkpoint folder at the shared root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = f"{shared_root(spark)}/checkpoints"
    sc.setCheckpointDir(target)
    return target
