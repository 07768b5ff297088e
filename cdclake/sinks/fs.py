"""Small file-system helpers over Hadoop's FileSystem, so any Hadoop path works
(HDFS, object stores, local folders)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, p = _fs(spark, pattern)
    return [s.getPath().toString() for s in (fs.globStatus(p) or [])]


def sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Bytes of each file that matches ``pattern``."""
    fs, p = _fs(spark, pattern)
    return [s.getLen() for s in (fs.globStatus(p) or [])]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created in this same run; never pass any other."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The file's text, or None when it does not exist."""
    fs, p = _fs(spark, path)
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


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file that is not blank, or an empty text; reads no further."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        io = spark.sparkContext._jvm.java.io
        reader = io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        while line is not None and not line.strip():
            line = reader.readLine()
        return line or ""
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def committed_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix`` that hold a ``_SUCCESS`` marker."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name)
    return found
