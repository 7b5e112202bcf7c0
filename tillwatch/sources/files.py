"""File utilities for any Hadoop-compatible file system."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so later jobs resolve it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document. Return ``None`` if it is missing or malformed, e.g. after an interrupted write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = stream.readAllBytes()
    finally:
        stream.close()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def write_note(spark: SparkSession, path: str, document: Any) -> None:
    """Write the next numbered version of a JSON document. Versions are never overwritten, so a crash loses none."""
    versions = _list_json_versions(spark, path)
    write_json(spark, f"{path}.{len(versions):09}" if versions else path, document)


def read_versioned_json(spark: SparkSession, path: str) -> Any:
    """Return the latest complete version of a JSON document, or ``None`` if there is none."""
    documents = (
        read_json(spark, version)
        for version in reversed(_list_json_versions(spark, path))
    )
    return next((document for document in documents if document is not None), None)


def _list_json_versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(glob_paths(spark, f"{path}*"))


def relative_paths(spark: SparkSession, folder: str, uris: Iterable[str]) -> list[str]:
    """Convert file URIs reported by Spark to paths relative to ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    base = fs.makeQualified(hadoop_path).toUri().getPath()
    return [unquote(urlparse(uri).path).removeprefix(f"{base}/") for uri in uris]


@contextmanager
def replacing(spark: SparkSession, folder: str, marker: str) -> Iterator[None]:
    """Guard a block that overwrites ``folder`` and then writes a ``marker`` file in it.

    Only earlier output of such a block can be overwritten, so a mistyped path cannot destroy data. While the block
    runs, a sibling in-progress marker records ownership; it is left in place on failure to allow a retry.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    in_progress_marker = f"{hadoop_path.getParent().toString() or '.'}/.{hadoop_path.getName()}.replacing"
    is_managed = exists(spark, f"{folder}/{marker}") or exists(
        spark, in_progress_marker
    )
    if not is_managed and fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{folder} holds files that this library did not write, and is not replaced"
        )
    write_json(spark, in_progress_marker, folder)
    yield
    fs.delete(_get_fs_and_path(spark, in_progress_marker)[1], False)
