"""File utilities for any Hadoop-compatible file system."""

import os
import uuid
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hadoop's put-if-absent key, used as both a create option and a path capability.
_CONDITIONAL_PUT = "fs.option.create.conditional.overwrite"

_own_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write_and_close(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _write_exclusive(path: Path, text: str) -> None:
    with path.open("xb") as stream:
        stream.write(text.encode())
        stream.flush()
        os.fsync(stream)


def _link_into_place(folder: str, name: str, text: str) -> None:
    """Create a local file via a hard link, which unlike a POSIX rename fails if the target exists.

    Without hard link support, creation is still exclusive, but readers may briefly see it empty.
    """
    temp_path = Path(folder, f"_{name}.{uuid.uuid4().hex}")
    _write_exclusive(temp_path, text)
    try:
        os.link(temp_path, temp_path.with_name(name))
    except OSError:
        _write_exclusive(temp_path.with_name(name), text)
    finally:
        temp_path.unlink()


def _put_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Create an object atomically with a conditional put, which fails if the key exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        _write_and_close(
            fs.createFile(hadoop_path).must(_CONDITIONAL_PUT, True).build(), text
        )
    except Py4JJavaError as error:
        if fs.exists(hadoop_path):
            raise FileExistsError(path) from error
        raise


def _rename_into_place(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a temporary file and rename it. With HDFS semantics this fails if the target exists."""
    fs, temp_path = _get_fs_and_path(spark, f"{folder}/_{name}.{uuid.uuid4().hex}")
    _write_and_close(fs.create(temp_path, False), text)
    path = f"{folder}/{name}"
    if not fs.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        fs.delete(temp_path, False)
        raise (
            FileExistsError(path)
            if exists(spark, path)
            else OSError(f"could not create {path}")
        )


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, never overwriting an existing file.

    The path is claimed in a single file system operation. Among concurrent writers, within or
    across applications, exactly one succeeds and the others get ``FileExistsError``.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    # Resolve any mount table, since the write strategy depends on the underlying file system.
    folder = fs.resolvePath(hadoop_path.getParent())
    name = hadoop_path.getName()
    fs, _ = _get_fs_and_path(spark, folder.toString())
    if folder.toUri().getScheme() == "file":
        _link_into_place(folder.toUri().getPath(), name, text)
    elif fs.hasPathCapability(folder, _CONDITIONAL_PUT):
        _put_if_absent(spark, f"{folder.toString()}/{name}", text)
    else:
        _rename_into_place(spark, folder.toString(), name, text)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def new_folder(spark: SparkSession, prefix: str, temporary: bool = False) -> str:
    """Create a folder whose path is the prefix plus a unique suffix.

    A temporary folder is deleted when the application exits.
    """
    path = f"{prefix}{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)
    _own_folders.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``new_folder`` in this application. Other paths are rejected."""
    if path not in _own_folders:
        raise ValueError(f"refusing to remove {path}: this application did not make it")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _own_folders.remove(path)
