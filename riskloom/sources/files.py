"""File and directory operations for any Hadoop-compatible file system (HDFS, object store, local)."""

import posixpath
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List partition values from the `column=value` subdirectories of `folder`."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/{column}=*")
    return [
        status.getPath().getName().partition("=")[2]
        for status in fs.globStatus(pattern) or []
    ]


def list_partition_numbers(spark: SparkSession, folder: str, column: str) -> list[int]:
    return sorted(int(value) for value in list_partition_values(spark, folder, column))


def next_partition_number(spark: SparkSession, folder: str, column: str) -> int:
    return max(list_partition_numbers(spark, folder, column), default=-1) + 1


def set_mtimes_by_name(spark: SparkSession, pattern: str) -> None:
    """Set modification times in file name order, since file stream sources order files by modification time."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    paths = sorted(
        (status.getPath() for status in fs.globStatus(path)),
        key=lambda file_path: file_path.getName(),
    )
    for mtime_seconds, file_path in enumerate(paths, int(time.time()) - len(paths)):
        fs.setTimes(file_path, 1000 * mtime_seconds, -1)


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Replace the file suffix `old` with `new` in `folder`, for extensions that Spark's writers do not produce."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/*{old}")
    for status in fs.globStatus(pattern) or []:
        path = status.getPath()
        if not fs.rename(
            path,
            _resolve_hadoop_path(spark, path.toString().removesuffix(old) + new)[1],
        ):
            raise OSError(f"cannot rename {path.toString()}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to `folder` if the block succeeds.

    The commit is atomic only on file systems with atomic directory renames.
    """
    staging_dir = posixpath.join(
        posixpath.dirname(folder.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, staging_dir
    ), _resolve_hadoop_path(spark, folder)
    fs.mkdirs(source)
    yield staging_dir
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"cannot publish {folder}: it exists already")


class FolderPublisher:
    """Publishes and tracks directories so that a long-running job cleans up only the ones it created."""

    def __init__(self, spark: SparkSession):
        self._spark, self._published = spark, set()

    def create(self, parent: str, purpose: str) -> str:
        """Create and track a directory with a unique random suffix."""
        folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"
        fs, path = _resolve_hadoop_path(self._spark, folder)
        fs.mkdirs(path)
        self._published.add(folder)
        return folder

    @contextmanager
    def publishing(self, folder: str) -> Iterator[str]:
        with publishing(self._spark, folder) as staging_dir:
            yield staging_dir
        self._published.add(folder)

    def keep_only(self, retained_folders: Iterable[str]) -> None:
        for folder in self._published - set(retained_folders):
            fs, path = _resolve_hadoop_path(self._spark, folder)
            fs.delete(path, True)
            self._published.remove(folder)
