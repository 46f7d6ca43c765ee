"""File operations for output tables, on any Hadoop-compatible file system."""

import contextlib
import hashlib
import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_STATUS = re.compile(
    r"path=(?P<path>.*?); isDirectory=(?:true|false; length=(?P<length>\d+)).*?"
    r"; modification_time=(?P<time>-?\d+)"
)


def _join_java_array(spark: SparkSession, array: JavaObject) -> str:
    """Join a Java array with newlines in the JVM to avoid a slow Py4J call per element."""
    return getattr(spark._jvm, "scala.Predef").genericWrapArray(array).mkString("\n")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        path.rpartition("/")[2] for path in _join_java_array(spark, paths).splitlines()
    )


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Recursively list the files at ``path`` as sorted (path, size, modification time) tuples."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    files = []
    for status in _STATUS.finditer(
        _join_java_array(spark, file_system.listStatus(hadoop_path))
    ):
        if status["length"] is None:
            files += list_files(spark, status["path"])
        else:
            files.append((status["path"], int(status["length"]), int(status["time"])))
    return sorted(files)


def stamp(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file at or under ``path`` is added, removed or rewritten."""
    file_metadata = [
        (file_path.rpartition("/")[2], *rest)
        for file_path, *rest in list_files(spark, path)
    ]
    return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:24]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with contextlib.closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def make_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def make_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted on application exit, failing if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


class OwnedDirectory:
    """A new, uniquely named directory that only the instance that created it can delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self, *parts: str) -> None:
        """Recursively delete the directory, or only the subpath given by ``parts``."""
        self._file_system.delete(
            self._location.suffix("".join(f"/{p}" for p in parts)), True
        )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
