"""Monitor parameters and session helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Monitor defaults: a 30-second check interval and a 20 km/h limit.
DEFAULT_INTERVAL_US = 30 * MICROS_PER_SECOND
DEFAULT_LIMIT_KMH = 20.0

# Rows per ordered-scan chunk.  One vehicle's history is cut into chunks of
# about this many rows so that no single task has to hold a hot vehicle.
DEFAULT_CHUNK_ROWS = 2_000_000
CHUNK_ROWS_CONF = "fleetpulse.scan.chunkRows"


@dataclass(frozen=True)
class MonitorConfig:
    """Limit and check interval of the speed monitor."""

    limit_kmh: float = DEFAULT_LIMIT_KMH
    interval_us: int = DEFAULT_INTERVAL_US

    def __post_init__(self) -> None:
        if not self.limit_kmh > 0:
            raise ValueError("limit_kmh must be positive")
        if self.interval_us <= 0:
            raise ValueError("interval_us must be positive")


def chunk_rows(spark: SparkSession, override: int | None = None) -> int:
    """Target rows per ordered-scan chunk: argument, session conf, then default."""
    if override is not None:
        return int(override)
    value = spark.conf.get(CHUNK_ROWS_CONF, None)
    return int(value) if value else DEFAULT_CHUNK_ROWS


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write intermediate tables, streaming checkpoints or sinks put them
    under this folder so that every executor can reach them.  Only a
    single-machine ``local`` session without the setting gets a fresh folder of
    its own; a cluster session without it is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="fleetpulse-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


STAGE_CONF = "fleetpulse.stageIntermediates"
_staged = threading.local()


def stage(df, name: str, lasting: bool = False):
    """Write an intermediate result under the shared folder and read it back.

    Used where several branches of one job read the same derived rows (the
    chunked scans join a frame with summaries of itself): the rows are
    computed once, later steps plan against a plain Parquet scan, and a lost
    executor re-reads the table instead of recomputing its lineage.  Set
    ``fleetpulse.stageIntermediates`` to ``false`` to keep one lazy plan.
    A ``lasting`` table outlives the innermost :func:`temporary_tables` block.
    """
    spark = df.sparkSession
    if spark.conf.get(STAGE_CONF, "true").lower() != "true":
        return df
    path = new_work_dir(spark, name)
    blocks = getattr(_staged, "blocks", [])[: -1 if lasting else None]
    if blocks:
        blocks[-1].append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stage` writes inside the block when the block ends.

    For jobs that run for long, such as the micro-batches of a stream.  Whatever
    is built on these tables must have been written by then.
    """
    outer = getattr(_staged, "blocks", [])
    _staged.blocks = [*outer, []]
    try:
        yield
    finally:
        for path in _staged.blocks[-1]:
            remove_folder(spark, path)
        _staged.blocks = outer


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made itself, in whatever file system it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return os.path.join(shared_dir(spark), "fleetpulse", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


_SHIPPED_CONF = "fleetpulse.pythonPackageShipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that run its pandas functions.

    Zips the package once per session into the shared folder and adds it with
    ``addPyFile``; executors that already have it installed are unaffected.
    """
    if spark.conf.get(_SHIPPED_CONF, None) == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="fleetpulse-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "fleetpulse"), "zip", root_dir=os.path.dirname(package_dir), base_dir="fleetpulse"
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
