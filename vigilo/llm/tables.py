"""Frames that are computed once, and files that tasks write and read in the shared folder."""

from __future__ import annotations

from urllib.parse import urlparse

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vigilo.sources.tables import materialize, quote, run_dir

__all__ = ["documents", "file_system", "materialize", "quote", "run_dir", "text_or_empty"]


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``; data_dir may be any path that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text"):
    return F.coalesce(F.col(name).cast(StringType()), F.lit(""))


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path (local or mounted, HDFS, S3 or GCS), and the path inside it."""
    if not urlparse(path).scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)
