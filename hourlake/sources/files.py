"""File utilities for any Hadoop-compatible file system configured in Spark."""

import re
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Capability and option key for conditional writes, which prevent overwrites on an object store.
_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, independent of the working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it is not a directory."""
    fs, hadoop_path = _resolve_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists.

    The file system resolves races between concurrent writers: by a conditional write on an object
    store, a hard link on a mounted disk, and otherwise a rename, which never overwrites on HDFS.
    Stores that support none of these only get a best-effort existence check.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.hasPathCapability(hadoop_path, _CONDITIONAL_CREATE_OPTION):
        _write(
            fs.createFile(hadoop_path).must(_CONDITIONAL_CREATE_OPTION, True).build(),
            text,
        )
        return
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file" and _create_via_hard_link(Path(uri.getPath()), text):
        return
    temp_file = _temp_path(path)
    _write(fs.create(_resolve_path(spark, temp_file)[1], False), text)
    move(spark, temp_file, path)


def _temp_path(path: Path | str) -> str:
    return f"{path}.{uuid.uuid4().hex}.draft"


def _write(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _create_via_hard_link(path: Path, text: str) -> bool:
    """Create a local file by a hard link to its draft. False if the disk has no hard links."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_file = Path(_temp_path(path))
    temp_file.write_bytes(text.encode())
    try:
        path.hardlink_to(temp_file)
    except FileExistsError:
        raise
    except OSError:
        return False
    finally:
        temp_file.unlink()
    return True


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Rename a file or directory, failing if the destination exists."""
    fs, source = _resolve_path(spark, path)
    _, target = _resolve_path(spark, destination)
    if fs.exists(target):
        raise FileExistsError(destination)
    if not fs.rename(source, target):
        raise OSError(f"could not move {path} to {destination}")
