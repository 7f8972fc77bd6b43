"""Directory listing and small-file I/O on any file system that Spark supports."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Entry:
    """A file or folder in a directory listing."""

    path: str
    name: str
    is_folder: bool


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """List a folder non-recursively, sorted by name. Raise ``FileNotFoundError`` if it is missing."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        raise FileNotFoundError(folder)
    entries = []
    for status in fs.listStatus(jvm_path):
        path = status.getPath()
        entries.append(Entry(path.toString(), path.getName(), status.isDirectory()))
    return sorted(entries, key=lambda entry: entry.name)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Check for the commit marker that shows Spark finished writing a folder."""
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a config or metadata file."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    with closing(fs.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file, such as a config or metadata file."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path, True)) as stream:
        stream.write(text.encode())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
