"""Where jobs write their tables.

Jobs that publish tables write them below a shared folder that every executor
can reach: the session's ``spark.checkpoint.dir``.  A session without it is an
error, because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return configured.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Default location of the table ``name`` derived from the landing folder ``data_dir``."""
    return f"{shared_root(spark)}/pressurewatch/{dataset_tag(data_dir)}/{name}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a job, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
