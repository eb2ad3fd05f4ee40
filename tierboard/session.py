"""Session helpers: building a local session and finding the checkpoint folder.

On a cluster the session is created by the platform and names a shared checkpoint
folder in ``spark.checkpoint.dir``; the library reads that setting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "tierboard") -> SparkSession:
    """A session with AQE on, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the one that the session names in ``spark.checkpoint.dir``; where none is
    named, a folder below the warehouse, which every executor reaches as well.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def new_folder(spark: SparkSession, what: str) -> str:
    """A new name in the shared folder, for tables whose place the caller leaves open."""
    return f"{checkpoint_root(spark).rstrip('/')}/{what}-{uuid.uuid4().hex}"


def private_folder(spark: SparkSession, what: str) -> str:
    """A new folder for personal data, below a shared one that only its owner can open."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    parent = fs.Path(checkpoint_root(spark), f"private-{uuid.uuid4().hex}")
    system = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.FileSystem.mkdirs(system, parent, fs.permission.FsPermission("700"))
    return f"{parent}/{what}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where later steps must see exactly one partitioning of the data,
    and to keep long lineages short so lost executors recompute little.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
