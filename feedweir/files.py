"""Utilities for directory listings, marker files and small files on any Hadoop-compatible file system.

Not used to read or write table data.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_PARALLEL_CALLS = 16


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolving ``.``, ``..`` and local symbolic links."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    scheme, _, rest = fs.makeQualified(hadoop_path).toString().partition(":")
    return f"{scheme}:{os.path.realpath(rest) if scheme == 'file' else rest}"


def paths_overlap(spark: SparkSession, glob: str, folder: str) -> bool:
    """Check whether a path or glob can match the folder, one of its descendants or one of its ancestors."""
    glob_parts, folder_parts = (
        qualify_path(spark, path).rstrip("/").split("/") for path in (glob, folder)
    )
    matcher = getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern")
    return all(
        pattern == part or matcher(pattern).matches(part)
        for pattern, part in zip(glob_parts, folder_parts)
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file atomically via a temporary file. An existing file is overwritten in place."""
    if exists(spark, path):
        write_text(spark, path, text)
    else:
        folder, _, name = path.rpartition("/")
        write_text(spark, f"{folder}/_{name}.draft", text)
        move(spark, f"{folder}/_{name}.draft", path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_hadoop_path(spark, source), target_path):
        raise OSError(f"cannot move {source} to {target}")


def run_in_parallel(func: Callable[[str], None], names: Iterable[str]) -> None:
    """Call ``func`` for each name in a thread pool, since file system calls are I/O-bound."""
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        list(pool.map(func, names))


class UniqueFolder:
    """A newly created, uniquely named folder. It holds no pre-existing data, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)
        self._system, self._location = _get_filesystem_and_path(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
