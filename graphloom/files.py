"""Small file operations on the cluster's file system, whichever the session uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The cluster file system holding ``path`` and the path object for it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def remove_own_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder this run wrote (a finished loop round), through the
    cluster's file system. Returns False when the session gives no access to
    it (the folder is then simply left in place)."""
    try:
        fs, hadoop_path = file_system(spark, path)
        return bool(fs.delete(hadoop_path, True))
    except Exception:
        return False


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system (True when that
    cannot be asked, so the caller's read decides)."""
    try:
        fs, hadoop_path = file_system(spark, path)
        return bool(fs.exists(hadoop_path))
    except Exception:
        return True


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none when it does not exist."""
    fs, hadoop_path = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def write_small(spark: SparkSession, path: str, text: str, replace: bool = True) -> bool:
    """Write a short text file. Without ``replace``, only if there is none yet:
    of several writers at once, one gets True."""
    fs, hadoop_path = file_system(spark, path)
    try:
        out = fs.create(hadoop_path, replace)
    except Exception:
        if replace or not fs.exists(hadoop_path):
            raise
        return False
    out.write(bytearray(text.encode()))
    out.close()
    return replace or read_small(spark, path) == text


def read_small(spark: SparkSession, path: str) -> str | None:
    """A short text file, or None when there is none."""
    fs, hadoop_path = file_system(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def modified_at(spark: SparkSession, path: str) -> float:
    """Time of a file's last change, in seconds since 1970."""
    fs, hadoop_path = file_system(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000
