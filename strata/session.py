"""Session helpers: time zone, shared work folders and table paths."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Applications whose Python workers can import this package.
_shipped: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """Local session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All date arithmetic in this library is defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """A Spark SQL setting that holds within the block, also for streams that start there."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def filtered_joins(spark: SparkSession) -> Iterator[None]:
    """Joins of a small part of one table with a large table, within the block, shuffle little of the large one.

    Spark makes a Bloom filter of the small side's keys and drops rows that don't pass it. Nothing is broadcast.
    """
    bloom = "spark.sql.optimizer.runtime.bloomFilter"
    with ExitStack() as settings:
        settings.enter_context(setting(spark, f"{bloom}.enabled", "true"))
        settings.enter_context(setting(spark, f"{bloom}.applicationSideScanSizeThreshold", 0))
        settings.enter_context(setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1))
        yield


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so executors on any host can read them and
    lineage can be cut by reading a written table back. A session with a local master may leave it unset and gets
    a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, NFS)")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/strata/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<data_dir>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which cuts the lineage and survives lost executors."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _package_found(batches):
    import importlib.util

    import pyarrow as pa

    for _ in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("strata") is not None]})


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, for operators that run Python on the executors.

    Clusters normally install the package on every node, and then this does nothing. Otherwise Spark sends the
    workers a zip of it, once per application.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    probe = _package_found
    probe.__module__ = "__main__"  # sent by value, as the package may be missing there
    if not spark.range(1).mapInArrow(probe, "found boolean").first()["found"]:
        folder = os.path.dirname(os.path.abspath(__file__))
        archive = shutil.make_archive(
            os.path.join(tempfile.mkdtemp(prefix="strata-package-"), "strata"), "zip", os.path.dirname(folder), "strata"
        )
        spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
