"""File utilities for any Hadoop-compatible file system. Paths are always literal, never glob patterns."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from operator import attrgetter

from pyspark.sql import SparkSession

from tideway.patterns.staging import get_shared_dir

# Spark local properties are thread-local. Unlike a Python global, they are not serialized with pickled code.
_BLOCK_FOLDER = "tideway.blockFolder"


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``. Spark readers would otherwise interpret ``run[1]`` as ``run1``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's files and subdirectories, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths into one string to fetch them from the JVM in a single Py4J call.
    paths = _get_java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil.stat2Paths")(
        fs.listStatus(hadoop_path)
    )
    joined = _get_java_class(spark._jvm, "scala.Predef.genericWrapArray")(
        paths
    ).mkString("\0")
    return [path.rpartition("/")[2] for path in joined.split("\0") if path]


def get_folder_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not rename {path} to {new_path}.")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits.

    Inside a :func:`releasing_temporary_folders` block, it is created under that block's directory instead.
    """
    parent = spark.sparkContext.getLocalProperty(_BLOCK_FOLDER) or parent
    temp_dir = f"{parent.rstrip('/')}/tideway-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def releasing_temporary_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every :func:`temporary_folder` that this thread created inside the ``with`` block."""
    sc = spark.sparkContext
    outer_dir = sc.getLocalProperty(_BLOCK_FOLDER)
    block_dir = temporary_folder(spark, get_shared_dir(spark))
    sc.setLocalProperty(_BLOCK_FOLDER, block_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_BLOCK_FOLDER, outer_dir)
        fs, hadoop_path = _resolve_hadoop_path(spark, block_dir)
        fs.delete(hadoop_path, True)


@cache
def _get_java_class(jvm, name: str):
    return attrgetter(name)(jvm)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
