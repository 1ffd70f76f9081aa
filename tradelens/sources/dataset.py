"""A dataset of several tables that changes for all readers at once.

Each build stores its tables under ``<root>/versions/<version>/`` and, last of all,
a manifest of one small file, which appears in a single step. The live version is
the latest one with a manifest, so a build that stops leaves the earlier dataset in
place. Readers resolve the version once and then see one build only. Earlier
versions stay on disk for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.sources.stored import read_star_table

MANIFEST = "manifest"
MANIFEST_SCHEMA = "table_name string, n_rows long, total_value double, version string"


def _latest(spark: SparkSession, root: str) -> str | None:
    manifests = f"{root.rstrip('/')}/versions/*/{MANIFEST}"
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifests).agg(F.max("version")).first()[0]
    except AnalysisException:  # no build has got as far as its manifest
        return None


def live_version(spark: SparkSession, root: str) -> str:
    """The folder that holds the live tables."""
    version = _latest(spark, root)
    if version is None:
        raise ValueError(f"no complete dataset under {root}")
    return f"{root.rstrip('/')}/versions/{version}"


def open_dataset(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the live version by name."""
    folder = live_version(spark, root)
    names = [r["table_name"] for r in spark.read.parquet(f"{folder}/{MANIFEST}").collect()]
    return {name: read_star_table(spark, folder, name) for name in names}


def new_version(spark: SparkSession, root: str) -> str:
    """A folder for the tables of a build that is to follow the live one.

    Of two builds that run at once, one ends up live, the same for all readers.
    """
    latest = _latest(spark, root)
    number = int(latest.split("-")[0]) + 1 if latest else 1
    return f"{root.rstrip('/')}/versions/{number:08d}-{uuid.uuid4().hex}"


def publish(tables: DataFrame, folder: str) -> None:
    """Make the build in ``folder`` live; ``tables`` lists its table_name, n_rows and total_value."""
    version = folder.rsplit("/", 1)[1]
    tables.withColumn("version", F.lit(version)).coalesce(1).write.parquet(f"{folder}/{MANIFEST}")
