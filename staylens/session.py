"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("staylens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    The cluster names it in ``spark.checkpoint.dir``. A local session without
    that setting gets a fresh folder of its own; a cluster session without it
    is an error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    # Set by hand for this session: Spark has added a folder of this application's own.
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="staylens-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A new path for a named job output under the shared work folder.

    Every call gets a folder of its own, so no later call or application replaces a
    result that is still being read.
    """
    return os.path.join(work_dir(spark), "staylens", "results", *parts, uuid.uuid4().hex)


def state_path(spark: SparkSession, *parts: str) -> str:
    """The lasting path of state that later applications find again: run log, saves, stream progress."""
    return os.path.join(work_dir(spark), "staylens", "state", *parts)


# The JVM never compiles a method with more bytes of code than this; it interprets it, which is several times slower.
COMPILED_BYTES = 8_000


@contextmanager
def compiled_stages(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark takes a stage apart whose one generated method is too long for the JVM to compile."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), COMPILED_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers of every executor.

    Jobs whose tasks run Python (grouped pandas functions, streaming state) need
    the package on the executors; it is zipped once per application and added
    with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="staylens-code-")
    archive = shutil.make_archive(
        os.path.join(staging, "staylens"), "zip", root_dir=os.path.dirname(package_dir), base_dir="staylens"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
