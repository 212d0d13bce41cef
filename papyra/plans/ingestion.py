"""Daily file ingestion: copy admitted landed files to object keys and upsert the catalogue.

Copies run on the executors (``mapInPandas`` over the manifest), each file streamed in 8 MB
chunks, read back and verified; a failed copy leaves no object and yields a failure row, so it gets no catalogue row.  Landed names that differ only in case share
an object key; the newest of them is copied.  Files whose post has no forum user go
to a rejects output.  The catalogue is a versioned folder: the load reads the newest version
and writes the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papyra.operators.ingest import (DEFAULT_SINCE, catalog_rows, ingest_manifest, newest_per_object, platform_users,
                                     upsert_catalog, upsert_users)
from papyra.plans.runlog import RunLog
from papyra.session import scratch_path, ship_package
from papyra.sources.layers import write_layer
from papyra.sources.objects import ObjectStore
from papyra.sources.tables import Tables
from papyra.streaming.store import VersionedTable


def copy_objects(rows: DataFrame, landing_dir: str, object_root: str) -> DataFrame:
    """Copy each row's ``filename`` to ``object_root/file_path.file_type``; adds ``copied``/``error``.

    Both are addresses: folders that every executor reaches, or ``s3://``, ``gs://`` and ``hdfs://`` stores."""
    schema = T.StructType(rows.schema.fields + [T.StructField("copied", T.BooleanType()),
                                                 T.StructField("error", T.StringType())])

    def copy(batches):
        landed, objects = ObjectStore(landing_dir, plain=True), ObjectStore(object_root, plain=True)
        for pdf in batches:
            errors = []
            for name, path, ftype in zip(pdf["filename"], pdf["file_path"], pdf["file_type"]):
                try:
                    objects.write(f"{path}.{ftype}", landed.read(name))
                    errors.append(None)
                except OSError as e:
                    errors.append(f"{type(e).__name__}: {e}")
            yield pdf.assign(copied=[e is None for e in errors], error=errors)

    ship_package(rows.sparkSession)
    return rows.mapInPandas(copy, schema)


def run_file_ingestion(spark: SparkSession, listing: DataFrame, posts: DataFrame, catalog: DataFrame,
                       landing_dir: str | None, object_root: str | None, out_root: str, since: str,
                       users: DataFrame | None = None, source_users: DataFrame | None = None,
                       run_id: str = "file-ingestion") -> DataFrame:
    """Run one ingestion; returns the catalogue after the load.

    Without a ``landing_dir`` the objects are taken to be in place already and only the tables change.
    """
    log = RunLog(spark, f"{out_root}/run_log")
    table = VersionedTable(spark, f"{out_root}/files")

    def stage():
        manifest = ingest_manifest(listing, posts, since).persist()
        write_layer(manifest.where(F.col("status") == "rejected"), f"{out_root}/rejects")
        known = None
        if users is not None and source_users is not None:
            write_layer(upsert_users(users, source_users), f"{out_root}/users")
            known = spark.read.parquet(f"{out_root}/users")
        rows = catalog_rows(manifest, catalog, known)
        if landing_dir is not None:
            tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # large files spread over all of them
            write_layer(copy_objects(newest_per_object(rows).repartition(tasks), landing_dir, object_root), f"{out_root}/copies")
            copies = spark.read.parquet(f"{out_root}/copies")
            write_layer(copies.where(~F.col("copied")).select("filename", "error"), f"{out_root}/copy_failures")
            rows = rows.join(copies.where("copied"), ["file_path", "file_type"], "left_semi")
        after = upsert_catalog(catalog, rows)
        versions = table.versions()
        n = write_layer(after, table.path((versions[-1] + 1) if versions else 0))
        manifest.unpersist()
        return n

    log.run_stage(run_id, "file_ingestion", stage)
    return table.latest()


def file_ingestion_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the listing of a table folder into its catalogue; the files themselves are not part of the folder."""
    t = Tables(spark, root)
    unknown = [F.lit(None).cast("string").alias(c) for c in ("user_name", "email")]
    users = platform_users(t.files).select("id", "external_uid", *unknown, F.lit(True).alias("is_active"))
    forum = t.source_posts.where(F.col("external_uid").isNotNull()).select("external_uid", *unknown).distinct()
    return run_file_ingestion(spark, t.landed_files, t.source_posts, t.files, None, None, scratch_path(spark, "file-ingestion"),
                              DEFAULT_SINCE, users, forum)
