"""A keyed table in hash buckets: an update rewrites only the buckets in which a row changes.

``data/v=<n>/bucket=<b>`` holds the rows that update n wrote for bucket b, and a manifest names the newest
update of every bucket.  An update counts once its manifest is complete, so readers never see half of one.
Buckets that are out of use go once the manifest after the next is written, if this object wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.streaming.store import VersionedTable, remove_folder


class BucketedTable:
    """Rows with a unique ``key``, a boolean ``deleted`` and their arrival ``_order``; the greater order wins."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.key, self.data = spark, key, f"{root.rstrip('/')}/data"
        self.manifest = VersionedTable(spark, f"{root.rstrip('/')}/manifest", keep=2)
        self.buckets = buckets
        self.made: set[tuple[int, int]] = set()

    def places(self, below: int | None = None) -> dict[int, int]:
        """The update that holds each bucket; at most one entry for every bucket."""
        latest = self.manifest.latest(below)
        rows = [] if latest is None else latest.collect()
        if rows:
            self.buckets = rows[0]["buckets"]  # fixed when the table was made
        return {r["bucket"]: r["version"] for r in rows}

    def _read(self, places: dict[int, int]) -> DataFrame | None:
        if not places:
            return None
        return self.spark.read.parquet(*(f"{self.data}/v={v:012d}/bucket={b}" for b, v in sorted(places.items())))

    def latest(self) -> DataFrame | None:
        """All rows, deleted ones included; None before the first update."""
        return self._read(self.places())

    def _touched(self, rows: DataFrame) -> set[int]:
        return {r["bucket"] for r in rows.select(self._bucket()).distinct().collect()}

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def news(self, rows: DataFrame) -> DataFrame:
        """The ``rows`` (one for each key) that arrived after what is stored under their keys."""
        places = self.places()
        touched = self._touched(rows)
        stored = self._read({b: v for b, v in places.items() if b in touched})
        if stored is None:
            return rows
        return (rows.join(stored.select(self.key, F.col("_order").alias("_stored")), self.key, "left")
                .where(F.col("_stored").isNull() | (F.col("_order") > F.col("_stored"))).drop("_stored"))

    def replace(self, news: DataFrame) -> list[int]:
        """Store rows that ``news`` returned; the buckets that were written again.  No rows, no update."""
        places = self.places()
        touched = self._touched(news)
        if not touched:
            return []
        stored = self._read({b: v for b, v in places.items() if b in touched})
        rows = news if stored is None else stored.join(news.select(self.key), self.key, "left_anti").unionByName(news)
        version = max(self.manifest.versions(), default=-1) + 1
        (rows.withColumn("bucket", self._bucket()).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.data}/v={version:012d}"))
        now = places | {b: version for b in touched}
        self.manifest.write(self.spark.createDataFrame([(b, v, self.buckets) for b, v in now.items()], "bucket int, version bigint, buckets int").coalesce(1), version)
        self.made |= {(version, b) for b in touched}
        for v, b in self.made - {(v, b) for used in (places, now) for b, v in used.items()}:
            remove_folder(self.spark, f"{self.data}/v={v:012d}/bucket={b}")
            self.made.remove((v, b))
        return sorted(touched)
