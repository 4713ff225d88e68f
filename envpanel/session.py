"""Spark session defaults and the shared folder that jobs write into.

Jobs write their outputs and lineage cuts below the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``. It is read from the session; only a local
session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution (partition coalescing and
# skew-join splitting at run time), wall-clock time stamps, Arrow transfer to Python workers.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "envpanel", **conf: str) -> SparkSession:
    """A session with :data:`SESSION_DEFAULTS`, extra settings in ``conf`` winning."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Folders made for local sessions that have no spark.checkpoint.dir, by application.
_LOCAL_ROOTS: dict[str, str] = {}
_MAKING_ROOT = threading.Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The setting cannot change once a session runs, so a local session without it gets a new
    folder of its own, kept for the life of the application; a cluster session without it is an
    error, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        with _MAKING_ROOT:  # jobs can start from several threads
            root = _LOCAL_ROOTS.get(sc.applicationId)
            if root is None:
                root = tempfile.mkdtemp(prefix="envpanel-")
                _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short, stable folder name for an input folder: its base name and a hash of its path."""
    path = data_dir.rstrip("/")
    digest = hashlib.sha1(path.encode()).hexdigest()[:8]
    return f"{os.path.basename(path) or 'data'}-{digest}"


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where a job over the tables in ``data_dir`` writes ``parts``, below the shared folder."""
    return "/".join([checkpoint_root(spark), "envpanel", dataset_tag(data_dir), *parts])


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Make ``envpanel`` importable in Python workers (as ``--py-files`` would), once per application.

    Jobs that run Python on executors (grouped forecasts, optimizer passes) pickle functions of
    this package by reference. A zip of the package is built on the driver and shipped with
    ``addPyFile``; where the package is already installed on the workers this is harmless.
    """
    sc = spark.sparkContext
    with _SHIPPING:  # jobs can start from several threads
        if sc.applicationId in _SHIPPED:
            return
        package_dir = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(package_dir)
        archive = os.path.join(tempfile.mkdtemp(prefix="envpanel-pkg-"), "envpanel.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for root, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(root, name)
                        z.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)


@contextmanager
def beside(spark: SparkSession, job: Callable) -> Iterator[Future]:
    """Run ``job`` while the block goes on, so that neither leaves the cluster waiting for its last tasks.

    When the block ends the job has ended too, and what it failed with is raised.
    """
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(inheritable_thread_target(spark)(job))
        yield running
        running.result()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Put an empty file into ``folder`` that says its contents are all there; see :func:`is_complete`."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_COMPLETE")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_COMPLETE")


def open_run(spark: SparkSession, base: str) -> str:
    """The run folder below ``base`` that isn't marked complete, to go on with, or else a new one."""
    n = 0
    while is_complete(spark, f"{base}/run-{n}"):
        n += 1
    return f"{base}/run-{n}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete the folder ``path``, which the caller made itself in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
