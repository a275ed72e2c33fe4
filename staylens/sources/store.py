"""Outputs that later applications find again: models, encoders, baselines.

Every save gets a folder of its own. An append-only table per name lists the saves, and
the latest one counts. So a save never replaces another, a half-written folder is never
listed, and readers that hold an older version keep it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import output_path, state_path

SAVES_SCHEMA = "saved_at timestamp, path string"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def keep(spark: SparkSession, name: str, save: Callable[[str], object]) -> str:
    """Calls ``save`` with a fresh folder and lists that folder as the latest ``name``."""
    path = output_path(spark, name)
    save(path)
    entry = spark.createDataFrame([(datetime.now(timezone.utc), path)], SAVES_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(state_path(spark, "saves", name))
    return path


def kept(spark: SparkSession, name: str) -> str | None:
    """The folder of the latest save of ``name`` by any application, or None."""
    saves = read_or_none(spark, state_path(spark, "saves", name))
    return None if saves is None else saves.agg(F.max_by("path", "saved_at")).first()[0]


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object and file system, which reach every store that Spark can write to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a short text to ``path`` unless there is one already; tells whether it did.

    Of several writers only one succeeds, and readers never see half a text. The store
    must refuse to rename over an existing file, as HDFS does.
    """
    target, files = _file_system(spark, path)
    draft, _ = _file_system(spark, f"{target.getParent()}/_{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(text.encode("utf-8"))
    stream.close()
    if files.getUri().getScheme() != "file":
        published = files.rename(draft, target)
    else:
        # A local rename would replace the other text; a link does not.
        try:
            os.link(draft.toUri().getPath(), target.toUri().getPath())
            published = True
        except FileExistsError:
            published = False
    files.delete(draft, False)
    return published


def published(spark: SparkSession, path: str) -> str | None:
    """The text at ``path``, or None."""
    target, files = _file_system(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def published_count(spark: SparkSession, pattern: str) -> int:
    """How many published texts match a path pattern."""
    target, files = _file_system(spark, pattern)
    return len(files.globStatus(target) or ())
