"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import hashlib
import json
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Folders published by this process. remove_if_owned never deletes anything outside them.
_published_folders: set[str] = set()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def names_in(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return sorted entry names starting with ``prefix``, or ``[]`` if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if name.startswith(prefix))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def claim_folder(
    spark: SparkSession, path: str, arguments: Sequence[str | int]
) -> None:
    """Add a marker to a folder so that only a run with the same arguments can resume from it."""
    marker = f"{path}/_run-{hashlib.sha256(json.dumps(list(arguments)).encode()).hexdigest()}"
    if names_in(spark, path, "_run-") and not exists(spark, marker):
        raise FileExistsError(f"{path} holds the output of a run with other arguments")
    make_folder(spark, marker)


def _make_unique_folder(spark: SparkSession, parent: str, label: str) -> str:
    path = posixpath.join(parent, f"{label}-{uuid.uuid4().hex}")
    make_folder(spark, path)
    return path


def make_application_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a folder under ``parent`` that is deleted when the Spark application exits."""
    path = _make_unique_folder(spark, parent, label)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a folder under ``parent`` that is deleted when the block exits."""
    path = _make_unique_folder(spark, parent, label)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def atomic_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder, and atomically rename it to ``path`` if the block succeeds.

    Readers never see partial output. An existing ``path`` is never overwritten.
    """
    file_system, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(f"{path} already exists")
    with temporary_folder(
        spark, target.getParent().toString(), "_draft"
    ) as staging_path:
        yield staging_path
        _, source = _resolve_hadoop_path(spark, staging_path)
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"could not publish {path}; is another run writing to it?")
    _published_folders.add(qualify_path(spark, path))


def remove_if_owned(spark: SparkSession, published_folder: str, part: str) -> bool:
    """Delete subpath ``part`` if this process published the folder. Return True if deleted."""
    if qualify_path(
        spark, published_folder
    ) not in _published_folders or ".." in part.split("/"):
        return False
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{published_folder}/{part}")
    return file_system.delete(hadoop_path, True)
