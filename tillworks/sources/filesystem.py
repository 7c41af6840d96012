"""Utilities for paths and small text files on any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

WRITER_METADATA_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")


def join(folder: str, *names: str) -> str:
    """Join ``names`` onto a folder path, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers interpret as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at this exact path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True for a file, and False for a folder or a missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def iter_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over the names in a folder in descending order, fetching each lazily. A missing folder yields none."""
    fs, pattern = _get_fs_and_path(spark, join(escape_glob(folder), "*"))
    return (
        status.getPath().getName() for status in reversed(fs.globStatus(pattern) or [])
    )


def count_children(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the files and folders directly under ``folder`` whose names match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return len(
        fs.listStatus(hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))
    )


def list_skipped_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map name to path for the files that Spark's readers skip: empty files and names starting with '_' or '.'.

    ``path`` is a folder or a single file. Spark's success marker and checksum files are not data and are excluded.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    hidden = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("[_.]*")
    )
    empty = [status for status in fs.listStatus(hadoop_path) if status.getLen() == 0]
    files = [status.getPath() for status in (*hidden, *empty) if status.isFile()]
    return {
        file.getName(): file.toString()
        for file in files
        if not WRITER_METADATA_PATTERN.fullmatch(file.getName())
    }


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file within or across file systems."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


class UniquePath:
    """A new, uniquely named path under ``parent``. Only its owner writes to it, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._spark = spark

    def publish(self, name: str, folder: str) -> None:
        """Atomically move a file staged under this path into ``folder``."""
        fs, target = _get_fs_and_path(self._spark, join(folder, name))
        fs.mkdirs(target.getParent())
        if not fs.rename(
            _get_fs_and_path(self._spark, join(self.path, name))[1], target
        ):
            raise OSError(f"Could not publish {name} in {folder}")

    def remove(self) -> None:
        """Recursively delete this path."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


class TemporaryFolder(UniquePath):
    """A temporary folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "tillworks")
        fs, hadoop_path = _get_fs_and_path(spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Create or overwrite a file, creating its folder if needed. Only one chunk is held in memory at a time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for chunk in chunks:
            stream.write(chunk)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file, creating its folder if needed."""
    write_bytes(spark, path, [text.encode()])


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file written by ``write_text``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
