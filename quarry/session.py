"""Spark session settings and the workspace where jobs keep what they write."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (epoch conversions and zone
# arithmetic are written against it), adaptive execution for skewed keys, and
# Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "quarry",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", os.environ.get("QUARRY_DRIVER_MEMORY", "16g"))
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach). For a
    local master with no setting, a fresh folder under the system temp dir is used
    and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


ROWS_PER_TASK = 200_000  # that one task writes where the number of rows is known


def stored(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Writes ``df`` to a new folder under the shared folder and reads it back.

    Cuts the lineage of a result that several later steps read: it is computed once,
    and a lost executor costs a re-read rather than a recomputation. With ``rows``, the
    most rows that ``df`` can have, a small result is written as few files.
    """
    path = f"{shared_root(df.sparkSession)}/stored/{name}-{uuid.uuid4().hex}"
    (df if rows is None else df.repartition(rows // ROWS_PER_TASK + 1)).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Where one set of inputs keeps its tables, models, exports and stream checkpoints.

    A workspace is keyed by the input folder, so runs over different inputs never
    read each other's results. Tables are registered in a catalog database of the
    same key and stored as external Parquet tables under the workspace folder.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
        return cls(spark, f"{shared_root(spark)}/quarry/{digest}", f"quarry_{digest}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        """Qualified catalog name of a workspace table."""
        return f"{self.database}.{name}"

    def table_path(self, name: str) -> str:
        return self.path("tables", name)

    def fresh_path(self, *parts: str) -> str:
        """A path under the workspace that no earlier run has used (not created)."""
        return f"{self.path(*parts)}-{uuid.uuid4().hex[:12]}"
