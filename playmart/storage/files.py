"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_made_by_this_run: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_unique_folder(parent: str, prefix: str) -> str:
    """Return a unique folder path under `parent`, recording it as owned for `delete_if_owned`."""
    path = f"{parent}/{prefix}{uuid.uuid4().hex[:16]}"
    _made_by_this_run.add(path)
    return path


def delete_if_owned(spark: SparkSession, path: str) -> None:
    """Delete `path` only if it is at or under a `new_unique_folder` path from this run."""
    parts = path.split("/")
    ancestors = ("/".join(parts[: depth + 1]) for depth in range(len(parts)))
    if ".." not in parts and not _made_by_this_run.isdisjoint(ancestors):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        deleted_folders = [
            folder for folder in _made_by_this_run.copy() if folder.startswith(path)
        ]
        _made_by_this_run.difference_update(deleted_folders)


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    path = new_unique_folder(parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return an absolute, escaped URI matching a scan's `file_path`, keeping any trailing slash."""
    uri = _get_fs_and_path(spark, qualify_path(spark, path))[1].toUri().toString()
    return f"{uri}/" if path.endswith("/") else uri


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create `path` and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename `source` to `destination` within the same file system."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the direct subfolders of `path`, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Check whether Spark would find a file at or under `path`, stopping at the first match."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def contains_data_file(folder: JavaObject) -> bool:
        statuses = fs.listStatusIterator(folder)
        while statuses.hasNext():
            status = statuses.next()
            is_hidden = status.getPath().getName().startswith(("_", "."))
            if not is_hidden and (
                status.isFile() or contains_data_file(status.getPath())
            ):
                return True
        return False

    return fs.exists(hadoop_path) and contains_data_file(hadoop_path)


def read_control_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small control file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_control_file(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small control file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
