"""Session settings and the shared work folder.

Jobs that write tables, models or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir`` so that every executor
sees them and they survive the loss of any one machine.
"""

from __future__ import annotations

import hashlib
import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on; applied by build_session and safe to repeat.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Texts can be long; small batches bound the memory of Python workers.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # Archives have a folder per tag; by default each folder is listed by a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

_SHIPPING = threading.Lock()


def build_session(master: str = "local[*]", app: str = "chirpline",
                  checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the UI off, for command-line runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Runtime SQL settings for the length of a block; the former ones return after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; chirpline writes its tables, "
            "models and stream checkpoints under that shared folder")
    return root.rstrip("/") if root else None


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<checkpoint root>/chirpline``."""
    return "/".join([checkpoint_root(spark), "chirpline", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path for one run (stream checkpoints, sinks)."""
    return work_path(spark, "runs", *parts, uuid.uuid4().hex[:12])


def dataset_key(path: str) -> str:
    """A stable, readable folder name for a dataset location."""
    norm = os.path.normpath(path)
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(norm) or 'data'}-{digest}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on executors (feed fetching) call this once per
    context; it zips the package and hands it to ``SparkContext.addPyFile``,
    which serves the file to every executor.  Clusters that install the
    package on their executors can skip it.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    # Models are fitted in several threads; Spark refuses a second archive of the same name.
    with _SHIPPING:
        if getattr(sc, "_chirpline_shipped", False):
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="chirpline-lib-")
        archive = shutil.make_archive(os.path.join(staging, "chirpline"), "zip",
                                      os.path.dirname(pkg_dir), os.path.basename(pkg_dir))
        sc.addPyFile(archive)
        sc._chirpline_shipped = True
