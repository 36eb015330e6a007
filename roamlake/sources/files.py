"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import permutations

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Reject identical or nested paths, since overwriting one could destroy both."""
    qualified_paths = []
    for path in paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        qualified_paths.append(
            f"{fs.makeQualified(hadoop_path).toString().rstrip('/')}/"
        )
    for outer, inner in permutations(qualified_paths, 2):
        if inner.startswith(outer):
            raise ValueError(f"{inner} must lie outside {outer}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return one data file at or under ``path``, if any, without listing the whole tree."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    for status in fs.listStatus(hadoop_path):
        child = status.getPath().toString()
        if child.rpartition("/")[2].startswith(("_", ".")):
            continue
        data_file = child if status.isFile() else find_data_file(spark, child)
        if data_file:
            return data_file
    return None


def content_summary(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Return the recursive file count and size of ``path``, and its own modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return summary.getFileCount(), summary.getLength(), modified_at


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def change_mark(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a marker file in a single operation."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def create_marker(spark: SparkSession, path: str, instead_of: str) -> None:
    """Create a marker file, by renaming the previous marker ``instead_of`` if it exists."""
    if exists(spark, instead_of):
        change_mark(spark, instead_of, path)
    else:
        mark(spark, path)


def move_data_files(
    spark: SparkSession, written: str, target: str, depth: int = 0
) -> None:
    """Move part files ``depth`` levels under ``written`` to ``target``, keeping relative paths."""
    for path in glob_paths(spark, f"{written}/{'*/' * depth}part-*"):
        fs, destination = _resolve_hadoop_path(
            spark, "/".join([target, *path.split("/")[-depth - 1 :]])
        )
        fs.mkdirs(destination.getParent())
        if not fs.rename(_resolve_hadoop_path(spark, path)[1], destination):
            raise OSError(f"Could not move {path} to {target}")


def unique_path(parent: str, label: str) -> str:
    """Return a unique path under ``parent``, with ``label`` as its name prefix."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, label: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory on exit."""
    temp_dir = unique_path(parent, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    skip_cleanup = keep_on_error
    try:
        yield temp_dir
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            fs.delete(hadoop_path, True)
