"""Calendar dates of timestamps in a reader's time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def localize_dates(df: DataFrame, cols, tz: str) -> DataFrame:
    """Replace each of ``cols`` by its local date in ``tz`` as ``yyyy-MM-dd`` text.

    Values without a zone (``timestamp_ntz`` or text) are UTC wall-clock times; ``timestamp``
    values are instants.  Nulls and unparsable text stay null.  Other columns are untouched.
    """
    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for c in cols:
        if isinstance(types[c], T.TimestampType):
            wall, source = F.col(c).cast("timestamp_ntz"), session_tz
        else:
            wall, source = F.try_to_timestamp(F.col(c).cast("string")).cast("timestamp_ntz"), "UTC"
        local = F.convert_timezone(F.lit(source), F.lit(tz), wall)
        out = out.withColumn(c, F.date_format(local, "yyyy-MM-dd"))
    return out
