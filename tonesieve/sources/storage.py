"""Helpers for folders and small metadata files on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    If none is configured, only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonesieve-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tonesieve/{unique_name(purpose)}"


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output``, which must not exist yet, or a new shared path if it is None."""
    if output is None:
        return new_shared_path(spark, purpose)
    raise_if_exists(spark, output)
    return output


def raise_if_exists(spark: SparkSession, output: str) -> None:
    """Raise ``FileExistsError`` if ``output`` already exists."""
    if exists(spark, output):
        raise FileExistsError(f"The output folder already exists: {output}")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder in the shared folder and delete it on exit."""
    folder = new_shared_path(spark, purpose)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        remove_folder(spark, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder, which the caller must have created in this run with a ``unique_name``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or [] if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path points to a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or below the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, destination_path = _get_fs_and_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(source_path, destination_path):
        raise OSError(f"Could not rename {source} to {destination}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file without overwriting, and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()


def write_json_atomically(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small JSON record to a hidden temp file and rename it, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/{unique_name('_draft')}"
    write_bytes(spark, temp_path, json.dumps(record).encode())
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON record written by ``write_json_atomically``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
