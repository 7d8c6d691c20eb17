"""Raw input tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; the session's settings decide how it is split."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def files_stamp(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> str:
    """Changes when a file of the tables is added, removed or replaced: a digest of file names, sizes and times."""
    files = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        found = system.listFiles(path, True) if system.exists(path) else None
        while found is not None and found.hasNext():
            status = found.next()
            files.append((name, status.getPath().getName(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()
