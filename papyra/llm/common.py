"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from papyra.session import ship_package, stored


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_blocks(texts: Sequence[str], limit: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Cut a batch into ranges of about ``limit`` characters (one text at least), so that the arrays
    made from a range stay small whatever the lengths of the texts."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each, or one value if that is longer."""
    for batch in batches:
        step = max(1, batch.num_rows * limit // max(batch.column(column).nbytes, 1))
        yield from (batch.slice(a, step) for a in range(0, batch.num_rows, step))


def with_results(df: DataFrame, column: str, compute: Callable[[list], Sequence[Sequence]], results: str, keep: bool = False) -> DataFrame:
    """``df``, without ``column`` unless ``keep`` is set, beside what ``compute`` makes of a batch's values of that column:
    one sequence or Arrow array for each of the ``results`` (a schema string).  Other columns pass through as they are,
    nulls and large integers included."""
    kept = [c for c in df.columns if keep or c != column]
    new = StructType.fromDDL(results)
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    kinds = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, column):
            made = compute(batch.column(column).to_pylist())
            arrays = [values if isinstance(values, pa.Array) else pa.array(values, kind.type) for values, kind in zip(made, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + arrays, names=schema.names)

    return df.mapInArrow(run, schema)
