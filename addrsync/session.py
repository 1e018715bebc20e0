"""Session helpers: table loading, scratch folders and checkpoints.

Lineage is cut with ``DataFrame.checkpoint()``, which writes to the folder named
by ``spark.checkpoint.dir``. On a cluster that setting names a shared folder; it
is only filled in here when the session leaves it unset (local runs and tests).
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

REGISTRY_TABLES = (
    "reestr_objects",
    "adm_hierarchy",
    "addr_obj",
    "houses",
    "apartments",
    "units",
    "houses_params",
)
"""Typed regional tables, all partitioned by ``region``."""

CONTROL_TABLES = ("object_types", "archive_lines", "releases", "sync_state", "seed_catalog")


def build_session(
    app_name: str = "addrsync", master: str | None = None, shuffle_partitions: int | None = None, driver_memory: str | None = None
) -> SparkSession:
    """A session with the settings the jobs rely on: AQE with skew splitting, no UI.

    ``driver_memory`` only takes effect when this call starts the JVM (local runs).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, choosing a fresh local one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="addrsync-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder beside the checkpoints for tables a job writes itself."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


class Drafts:
    """Tables that a job works out again and again. Each is written as Parquet; the one of the same name before it is removed then.

    Checkpoints are not compressed and stay until Spark's driver happens to collect its garbage.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[str, str] = {}

    def write(self, name: str, *parts: DataFrame) -> DataFrame:
        """The union of ``parts``, written one after another, so that only one of them has shuffle files at a time."""
        path = scratch_dir(self.spark, name)
        for part in parts:
            part.write.mode("append").parquet(path)
        before = self._folders.get(name)
        self._folders[name] = path
        if before:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(parts[0].schema).parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def read_tables(spark: SparkSession, base: str, names=REGISTRY_TABLES + CONTROL_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder so later plans start from files."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_lineage_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its row count, counted by the same job."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    obs = Observation()
    out = cut_lineage(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return out, int(obs.get["n"])


def hold_partitioned(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` and cached, so that joins on them read it where it lies; call ``unpersist`` after the last.

    A checkpoint forgets how its rows are dealt out, and each join would shuffle them again.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = df.repartition(partitions, *keys).persist()
    held.count()  # only a filled cache tells a join how its rows are dealt out
    return held


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frees_shuffles(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have Spark delete the shuffle files of each step of ``operator`` when the step ends, not at some later time.

    An operator that writes down one step after another else keeps the files of all of them on disk at once.
    """

    @functools.wraps(operator)
    def run(table: DataFrame, *args, **kwargs) -> DataFrame:
        conf = table.sparkSession.conf
        before = conf.get(SHUFFLE_CLEANUP, "false")
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            result = operator(table, *args, **kwargs)
        finally:
            conf.set(SHUFFLE_CLEANUP, before)
        return result.select("*")  # planned anew, so that the result keeps its files and can be read again

    return run
