"""Export of the catalogue's stored texts as objects."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papyra.session import scratch_path, ship_package
from papyra.sources.layers import read_layer, write_layer
from papyra.sources.objects import ObjectStore
from papyra.sources.tables import Tables


def newest_texts(files: DataFrame) -> DataFrame:
    """(object_key, file_id, content): of the files with a text that share a key (exactly, case included) the one
    created last, then that with the greatest id; unknown creation counts as oldest."""
    texts = files.where(F.col("content").isNotNull()).withColumn("object_key", F.concat_ws(".", "file_path", "file_type"))
    order = F.struct("created_at", "id")
    newest = texts.groupBy("object_key").agg(F.max(order).alias("newest")).select("newest.id")  # only keys are grouped, the texts move once
    return texts.join(newest, "id", "left_semi").select("object_key", F.col("id").alias("file_id"), "content")


def write_objects(texts: DataFrame, address: str) -> DataFrame:
    """Store each ``content`` in UTF-8 under its ``object_key``: (object_key, file_id, bytes, sha256, error).

    A text that can't be stored leaves no object; its row has the reason and neither length nor checksum."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(address)
        for batch in batches:
            rows = []
            for key, content in zip(batch.column("object_key").to_pylist(), batch.column("content")):
                try:
                    rows.append((*store.write(key, [content.as_py().encode()]), None))
                except OSError as e:
                    rows.append((None, None, f"{type(e).__name__}: {e}"))
            sizes, sums, errors = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("object_key"), batch.column("file_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.string()),
                                              pa.array(errors, pa.string())], names=["object_key", "file_id", "bytes", "sha256", "error"])

    ship_package(texts.sparkSession)
    return texts.mapInArrow(write, "object_key string, file_id bigint, bytes bigint, sha256 string, error string")


def export_texts(files: DataFrame, address: str, report: str) -> DataFrame:
    """Copy the text of every catalogued file to the store at ``address``; the inventory of verified objects.

    All attempts, with the reasons of failures, are written to the folder ``report``.  A second export stores the
    same objects again."""
    write_layer(write_objects(newest_texts(files), address), report)
    return read_layer(files.sparkSession, report).where("error is null").drop("error")


def file_object_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the catalogue of a table folder to a new store in the shared folder."""
    work = scratch_path(spark, "file-export")
    return export_texts(Tables(spark, root).files, f"{work}/objects", f"{work}/report")
