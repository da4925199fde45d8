"""Session construction and the shared work folder.

Jobs that cut lineage (PageRank) or keep state (streams, keyed tables) need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; this module reads it from the session and never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ratewise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    Adaptive execution re-plans joins from measured sizes (so a gender table
    is broadcast only when it is actually small) and splits skewed shuffle
    partitions, which matters because one rater sends a tenth of all ratings.
    Time is UTC so epoch arithmetic on timestamps is stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Streaming state (window aggregates, deduplication, per-pair scores)
        # lives in RocksDB on local disk, not on the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply per-session settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    ckpt = checkpoint_root(spark, required=False)
    if ckpt and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(ckpt)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode (one machine, where
    any folder is shared by all tasks), a new temporary folder is used. On a
    cluster a missing setting is an error, never a silent machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # getCheckpointDir returns a unique child of the configured folder.
            root = root.rsplit("/", 1)[0]
    if not root and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        import tempfile
        root = tempfile.mkdtemp(prefix="ratewise-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder, for tables and stream checkpoints."""
    prepare_session(spark)
    return "/".join([checkpoint_root(spark).rstrip("/"), "ratewise", *parts])


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job (streams start from nothing there)."""
    return work_dir(spark, "runs", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage: a lost executor costs its own tasks, never the steps before.
    """
    path = fresh_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas-backed operators need it).

    Zips the package once per application and adds it with ``addPyFile``,
    which distributes it to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_ratewise_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ratewise-pkg-"), "ratewise.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._ratewise_shipped = True
