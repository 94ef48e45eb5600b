"""Session settings and the shared folder the jobs write their own tables to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ordermart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def size_listing_to_cluster(spark: SparkSession) -> None:
    """Size parallel file listing to the cluster unless the user set it.

    The raw zone has one folder per five-minute batch.  By default Spark lists
    such folders with up to 10,000 tasks of one folder each, where scheduling
    costs more than listing; twice the default parallelism keeps every core
    busy with real work.  An explicit setting is left alone.
    """
    if LISTING_PARALLELISM not in spark.conf.getAll:
        spark.conf.set(LISTING_PARALLELISM, str(2 * spark.sparkContext.defaultParallelism))


COALESCING = "spark.sql.adaptive.coalescePartitions.enabled"


@contextmanager
def small_partitions_apart(spark: SparkSession) -> Iterator[None]:
    """Leave shuffled partitions as they are, however few bytes they hold.

    Spark otherwise joins small partitions into one task.  Where rows go to a folder
    each, making the folders takes the time, not the bytes, so they need many tasks.
    """
    before = spark.conf.get(COALESCING)
    spark.conf.set(COALESCING, "false")
    try:
        yield
    finally:
        spark.conf.set(COALESCING, before)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, which a cluster shares.

    Lineage cuts and the tables a job keeps between its steps go here.  Without
    the setting, a checkpoint folder set on the context serves; only a local
    session, as in tests, gets a folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        if own := sc.getCheckpointDir():
            return own.rstrip("/")
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        root = tempfile.mkdtemp(prefix="ordermart-")
        sc.setCheckpointDir(root + "/checkpoints")
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
