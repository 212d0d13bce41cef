"""Listing of a landing folder: one row per file with its name, size and modification time.

The listing runs in tasks with ``pyarrow.fs`` (local folders, HDFS and object stores alike):
one task lists the folder itself, and for a recursive scan its subfolders are spread over
tasks, each listed in full there.  Rows stream out in batches, so no listing passes through
the driver.  Empty files are kept (Spark's ``binaryFile`` source skips them).  The first three
columns match the landed-files table the ingestion jobs take.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("mtime_ns", T.LongType()),
    T.StructField("size", T.LongType()),
])
_BATCH = 10_000
EPOCH = "1970-01-01 00:00:00"  # parsed as timestamp_ntz: UTC wall time, whatever the session zone


def _lister(recursive: bool):
    def list_folders(batches):
        import pyarrow.fs as pafs
        for pdf in batches:
            for folder in pdf["folder"]:
                fs, base = pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)
                prefix = folder[: len(folder) - len(base)] if "://" in folder else ""
                rows = []
                for info in fs.get_file_info(pafs.FileSelector(base, recursive=recursive)):
                    is_dir = info.type == pafs.FileType.Directory
                    rows.append((prefix + info.path, is_dir, info.mtime_ns, None if is_dir else info.size))
                    if len(rows) >= _BATCH:
                        yield pd.DataFrame(rows, columns=list(LISTING_SCHEMA.names))
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=list(LISTING_SCHEMA.names))
    return list_folders


def scan_files(spark: SparkSession, folder: str, recursive: bool = False,
               num_partitions: int | None = None) -> DataFrame:
    """(filename, mtime, size, path) of every file in ``folder`` (and below it if ``recursive``).

    ``mtime`` is the modification time as a UTC wall-clock timestamp.
    """
    root = spark.createDataFrame([(folder.rstrip("/"),)], "folder string")
    top = root.mapInPandas(_lister(False), LISTING_SCHEMA)
    entries = top
    if recursive:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        subfolders = top.where("is_dir").select(F.col("path").alias("folder")).repartition(n)
        entries = top.unionByName(subfolders.mapInPandas(_lister(True), LISTING_SCHEMA))
    files = entries.where(~F.col("is_dir"))
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("filename"),
        F.timestamp_add("MICROSECOND", F.expr("mtime_ns div 1000"), F.to_timestamp_ntz(F.lit(EPOCH))).alias("mtime"),
        F.col("size").cast("bigint").alias("size"),
        "path")
