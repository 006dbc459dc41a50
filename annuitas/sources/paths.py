"""File-system checks and moves on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the path exists and is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Files directly in a folder whose names end with ``suffix``."""
    fs, p = _fs(spark, folder)
    return [str(s.getPath().toString()) for s in fs.listStatus(p)
            if s.isFile() and s.getPath().getName().endswith(suffix)]


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Folders directly in a folder."""
    fs, p = _fs(spark, folder)
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def holds_files(spark: SparkSession, path: str) -> bool:
    """True when the path is a file, or a folder with files that Spark reads (not those led by "_" or ".")."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName()[0] not in "_.":
            return True
    return False


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file; an error if it exists, so that only one of several writers succeeds."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, replacing an earlier file at ``target``."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.exists(dst):
        fs.delete(dst, False)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")
