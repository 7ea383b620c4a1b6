"""Folders on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillcast.session import run_folder


def shared_uri(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` as a full URI, for code in tasks that writes files itself."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_folder(spark, name))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = system.makeQualified(path).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri
