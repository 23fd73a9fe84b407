"""Small file-system helpers over Hadoop's FileSystem API.

They work on any path Spark can read (local, HDFS, object stores) because they
go through the same FileSystem implementation as Spark's own readers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created itself earlier in this run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_own_folder(spark: SparkSession, source: str, destination: str) -> bool:
    """Move a folder this run wrote to ``destination``, which must not exist.

    Returns False (and moves nothing) when the destination exists or the
    file system refuses, so the caller can copy instead.
    """
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, destination)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a marker or manifest); it must not exist yet.

    Markers are never rewritten in place: each load adds a new one, so a
    crash can leave at most a missing marker, never a half-written one that
    replaced a good one.
    """
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
