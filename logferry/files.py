"""Reading and writing files from tasks, in folders that every executor sees."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark itself would use for it.

    A path without a scheme means the cluster's default file system to Spark, but the local
    disk to a Python task.
    """
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(conf).makeQualified(found).toString()


def open_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (``file:``, ``hdfs://``, ``s3://``) and the path in it.

    Local files are memory mapped, so what is read from them is not copied.
    """
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    if "://" in uri:
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(use_mmap=True), uri
