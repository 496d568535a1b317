"""Small-file I/O on the same file system that Spark resolves for a path."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI (scheme and host) that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{directory}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve_hadoop_path(spark, f"{directory}/{name}")[1]):
        raise OSError(f"Could not create {directory}/{name}")


def _resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from ``qualify_path`` with PyArrow, since tasks cannot access Spark's Hadoop file systems."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_on_executor(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_arrow_path(uri)
    return fs.open_input_file(path)


@contextmanager
def create_in_task(uri: str) -> Iterator[NativeFile]:
    """Yield an output stream that is committed atomically. Every attempt of a task must write the same content."""
    fs, path = _resolve_arrow_path(uri)
    parent_dir = path.rsplit("/", 1)[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)


class TempDirManager:
    """Generates unique temporary directory paths and tracks them, so that cleanup deletes only those paths."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def new(self, parent_dir: str, prefix: str) -> str:
        path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex[:16]}"
        self._paths.add(path)
        return path

    def remove_all(self, spark: SparkSession) -> None:
        while self._paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, self._paths.pop())
            fs.delete(hadoop_path, True)
