"""Small file-system queries through Hadoop's FileSystem, so paths may be local, HDFS or object stores."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by a Spark job is complete once the job commit left ``_SUCCESS`` in it."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of the files under ``path`` (names, lengths and modification times), so a stored
    result derived from them can be reused only while they are unchanged.

    Spark lists the files, in parallel where there are many folders, and no file is opened."""
    found = (0, 0)
    if exists(spark, path):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        found = tuple(files.agg(F.count(F.lit(1)), F.coalesce(F.sum(each), F.lit(0))).first())
    return hashlib.sha1(f"{path.rstrip('/')}|{found[0]}|{found[1]}".encode()).hexdigest()[:16]


def empty_files(spark: SparkSession, path: str, name_glob: str = "*") -> list[tuple[str, int]]:
    """``(qualified path, modification time in ms)`` of the zero-length files under ``path`` whose
    names match ``name_glob``. File sources plan no split for an empty file, so readers that must
    keep every file add these; this is file metadata, listed as Spark's file index lists it."""
    from fnmatch import fnmatch

    fsys, p = _fs_and_path(spark, path)
    out = []
    it = fsys.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        if st.getLen() == 0 and fnmatch(st.getPath().getName(), name_glob):
            out.append((str(st.getPath().toString()), int(st.getModificationTime())))
    return out
