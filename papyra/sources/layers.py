"""Reading and writing table layers (silver, gold, documents, reports) as Parquet folders.

``write_layer`` replaces a folder's rows and schema and returns the number of rows written,
counted by an ``Observation`` during the write itself (no second pass).  Paths may be any
Hadoop-compatible URI (``s3a://`` and the like pass through).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_layer(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> int:
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt).save(path)
    return int(obs.get["rows"])


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
