"""Session settings, table loading and work folders.

Jobs receive a session they did not create, so anything they rely on (UTC
time, the checkpoint folder) is checked or set at run time here.
"""

from __future__ import annotations

import importlib
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone, so windows and printed times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the jobs started inside the ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``<root>/order_feed.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be visible to every executor).
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if root.startswith("file:"):
            root = root[len("file:"):]
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="eddy-ckpt-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's outputs under the shared checkpoint folder.

    Without ``run`` every call gets a new folder; passing the same ``run``
    again resumes a streaming job from its saved state.
    """
    run = run or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "eddy", job, run)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package: str = "eddy") -> None:
    """Make ``package`` importable in the Python workers of this session.

    Functions that run in workers (pandas state functions, per-partition
    writers) are pickled by reference to their module, so the executors need
    the package. It is zipped from where the driver imports it and added with
    ``addPyFile``, which copies it to every executor, once per session."""
    mod = importlib.import_module(package)
    pkg_dir = list(mod.__path__)[0]
    key = (id(spark.sparkContext._jsc), pkg_dir)
    if key in _SHIPPED:
        return
    parent = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="eddy-pyfiles-"), f"{package}-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
