"""A keyed table kept as versioned Parquet folders, one per update.

Each update merges into the newest complete version and writes the next one.  Versions have their own
numbers, so a stream that lost its checkpoint and counts batches from 0 again still builds on all that
is stored, and the merge rule (the greater arrival order wins) makes replays harmless.  A folder counts
once Spark's ``_SUCCESS`` marker is in it.  Listing goes through Hadoop's FileSystem API, so
the store works on any shared file system the cluster can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Only for folders that the caller wrote itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


class VersionedTable:
    """``keep``: how many of the newest versions stay; older ones go if this object wrote them.  None keeps all."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self.made: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, below: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions() if below is None or v < below]
        if not vs:
            return None
        return self.spark.read.parquet(self.path(vs[-1]))

    def read(self, version: int) -> DataFrame:
        """The rows of one version, whatever came after it."""
        if version not in self.versions():
            raise ValueError(f"{self.root} has no complete version {version}")
        return self.spark.read.parquet(self.path(version))

    def append_version(self, df: DataFrame) -> int:
        """Write ``df`` as the newest version, whatever the number of the batch that it comes from; its number."""
        version = max(self.versions(), default=-1) + 1
        self.write(df, version)
        return version

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
        if self.keep:
            self.made = sorted({*self.made, version})
            while self.made[0] <= version - self.keep:
                remove_folder(self.spark, self.path(self.made.pop(0)))
