"""Change-data capture: decode change messages and keep keyed documents current.

The same functions serve batch and streaming.  Every event carries its arrival order
(timestamp, partition, offset); a keyed table's state is, per key, the event with the greatest
order, deletes included as markers.  Merging batches is therefore a max over orders: it gives
the same table for any split into micro-batches, and replaying old messages cannot revive a
deleted key or undo a later change.  Hot keys cost nothing special: ``max_by`` aggregates
partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papyra.functions import json as J
from papyra.operators.embed import embed_columns
from papyra.session import scratch_path
from papyra.sources.layers import write_layer
from papyra.sources.tables import Tables

FILES_TOPIC = "cdc.public.files"
LOGS_TOPIC = "cdc.public.logs"
COMPANIES_TOPIC = "cdc.public.companies"
ORDER = ["timestamp", "partition", "offset"]
FILE_FIELDS = [("id", "bigint"), ("title", "string"), ("file_path", "string"), ("file_type", "string"),
               ("file_size", "bigint"), ("topic_id", "int"), ("owner_id", "bigint"), ("external_uid", "bigint"),
               ("life_circle_id", "bigint"), ("content", "string"), ("created_at", "bigint")]


def decode(raw: DataFrame) -> DataFrame:
    """Every non-tombstone message with its parsed envelope and a ``reason`` when invalid."""
    msgs = raw.where(F.col("value").isNotNull())
    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    v = F.when(utf8, J.parse(text))
    msgs = msgs.select("topic", "partition", "offset", "timestamp", "key",
                       utf8.alias("_utf8"), v.alias("_v"))
    payload = J.get_variant(F.col("_v"), "$.payload")
    msgs = msgs.withColumn("payload", payload)
    op = J.get_str(F.col("payload"), "$.op")
    after = J.get_variant(F.col("payload"), "$.after")
    before = J.get_variant(F.col("payload"), "$.before")
    kind = F.when(op == "d", "delete").otherwise("upsert")
    reason = (F.when(~F.col("_utf8"), "not_utf8").when(~J.is_object(F.col("_v")), "not_json_object")
               .when(~J.is_object(F.col("payload")), "no_payload")
               .when((kind == "upsert") & ~J.is_object(after), "no_after"))
    return msgs.select("topic", "partition", "offset", "timestamp", "key", op.alias("op"), kind.alias("kind"),
                       before.alias("before"), after.alias("after"), reason.alias("reason"))


def decode_changes(raw: DataFrame) -> DataFrame:
    """Valid messages: (topic, partition, offset, op, kind, timestamp)."""
    d = decode(raw).where(F.col("reason").isNull())
    return d.select("topic", "partition", "offset", "op", "kind", "timestamp")


def quarantine(raw: DataFrame) -> DataFrame:
    """Undecodable messages with their position and reason."""
    return decode(raw).where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")


def split_changes(raw: DataFrame, folder: str) -> DataFrame:
    """The valid messages; the others are written to ``folder`` with their position and reason."""
    write_layer(quarantine(raw), folder)
    return decode_changes(raw)


def _order() -> F.Column:
    return F.struct(*[F.col(c) for c in ORDER])


def latest_state(events: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key, the event with the greatest order: (key, deleted, _order, fields...)."""
    payload = F.struct(F.col("deleted"), *[F.col(f) for f in fields], _order().alias("_order"))
    agg = events.groupBy(key).agg(F.max_by(payload, _order()).alias("_last"))
    return agg.select(key, "_last.*")


def live(state: DataFrame) -> DataFrame:
    return state.where(~F.col("deleted")).drop("deleted", "_order")


def current(state: DataFrame) -> DataFrame:
    """The live rows with their arrival order as ``version``."""
    return state.where(~F.col("deleted")).drop("deleted").withColumnRenamed("_order", "version")


def file_events(decoded: DataFrame) -> DataFrame:
    """Files topic events keyed by file id: upserts carry the whole after image."""
    d = decoded.where((F.col("topic") == FILES_TOPIC) & F.col("reason").isNull())
    ups = d.where(F.col("kind") == "upsert")
    dels = d.where(F.col("kind") == "delete")
    up_cols = [F.try_variant_get(F.col("after"), f"$.{f}", t).alias(f) for f, t in FILE_FIELDS]
    ups = ups.select(*ORDER, F.lit(False).alias("deleted"), *up_cols).where(F.col("id").isNotNull())
    ups = ups.withColumn("content", F.coalesce("content", F.lit("")))
    del_cols = [F.try_variant_get(F.col("before"), "$.id", "bigint").alias("id")] + \
               [F.lit(None).cast(t).alias(f) for f, t in FILE_FIELDS if f != "id"]
    dels = dels.select(*ORDER, F.lit(True).alias("deleted"), *del_cols).where(F.col("id").isNotNull())
    return ups.unionByName(dels)


FILE_COLUMNS = [f for f, _ in FILE_FIELDS]


def file_state(decoded: DataFrame) -> DataFrame:
    return latest_state(file_events(decoded), "id", [f for f in FILE_COLUMNS if f != "id"])


def file_documents(state: DataFrame, encoder=None) -> DataFrame:
    """Live file documents with ``created_at`` as a timestamp and title/content vectors."""
    docs = live(state).withColumn("created_at", F.timestamp_micros("created_at").cast("timestamp_ntz"))
    docs = docs.select(*FILE_COLUMNS)
    return embed_columns(docs, {"title": "vector_title", "content": "vector_content"}, encoder).select(
        *FILE_COLUMNS, "vector_title", "vector_content")


QUERY_FIELDS = ["owner_id", "query", "created_at", "ai_title", "accepted"]


def query_events(decoded: DataFrame) -> DataFrame:
    """Logs topic events keyed by the recommendation hash of ``ai_recommendation`` rows."""
    d = decoded.where((F.col("topic") == LOGS_TOPIC) & F.col("reason").isNull())
    ups = d.where((F.col("kind") == "upsert") & (J.get_str(F.col("after"), "$.action") == "ai_recommendation"))
    det = J.parse(J.get_str(F.col("after"), "$.details"))
    ups = ups.withColumn("_d", det)
    nonempty = F.size(F.map_keys(F.try_variant_get(F.col("_d"), "$", "map<string,variant>"))) > 0
    key = J.get_str(F.col("_d"), "$.hash_id")
    ml = J.parse(J.get_str(F.col("_d"), "$.ml_response"))
    ups = ups.where(J.is_object(F.col("_d")) & nonempty & key.isNotNull()).select(
        *ORDER, F.lit(False).alias("deleted"), key.alias("id"),
        J.get_str(F.col("after"), "$.user_id").alias("owner_id"),
        F.coalesce(J.get_str(F.col("_d"), "$.segment_name"), F.lit("")).alias("query"),
        J.get_long(F.col("after"), "$.created_at").alias("created_at"),
        J.get_str(ml, "$.title").alias("ai_title"), F.lit(False).alias("accepted"))
    dels = d.where((F.col("kind") == "delete") & (J.get_str(F.col("before"), "$.action") == "ai_recommendation"))
    bdet = J.parse(J.get_str(F.col("before"), "$.details"))
    dkey = F.coalesce(J.get_str(bdet, "$.hash_id"), J.get_str(F.col("before"), "$.hash_id"))
    dels = dels.select(*ORDER, F.lit(True).alias("deleted"), dkey.alias("id"),
                       F.lit(None).cast("string").alias("owner_id"), F.lit(None).cast("string").alias("query"),
                       F.lit(None).cast("bigint").alias("created_at"), F.lit(None).cast("string").alias("ai_title"),
                       F.lit(None).cast("boolean").alias("accepted")).where(F.col("id").isNotNull())
    return ups.unionByName(dels)


def query_state(decoded: DataFrame) -> DataFrame:
    return latest_state(query_events(decoded), "id", QUERY_FIELDS)


def query_documents(state: DataFrame, encoder=None) -> DataFrame:
    docs = live(state).withColumn("created_at", F.timestamp_micros("created_at").cast("timestamp_ntz"))
    docs = docs.select("id", *QUERY_FIELDS)
    return embed_columns(docs, {"query": "query_vector"}, encoder).select("id", *QUERY_FIELDS, "query_vector")


COMPANY_FIELDS = [("name", "string"), ("capital", "bigint"), ("phone", "string")]


def company_events(decoded: DataFrame) -> DataFrame:
    """Company topic events keyed by company id; a delete has no fields."""
    return company_images(decoded).select(*ORDER, "deleted", "company_id", *[F.try_variant_get(F.col("after"), f"$.{f}", t).alias(f) for f, t in COMPANY_FIELDS])


def company_images(decoded: DataFrame) -> DataFrame:
    """Company topic events with the whole ``after`` image of an upsert."""
    d = decoded.where((F.col("topic") == COMPANIES_TOPIC) & F.col("reason").isNull())
    deleted = F.col("kind") == "delete"
    key_id = J.get_str(J.parse(F.col("key").cast("string")), "$.company_id")
    gone = F.when(F.col("before").isNull() | F.is_variant_null(F.col("before")), key_id).otherwise(J.get_str(F.col("before"), "$.company_id"))
    return d.select(*ORDER, deleted.alias("deleted"), F.when(deleted, gone).otherwise(J.get_str(F.col("after"), "$.company_id")).alias("company_id"),
                    F.when(~deleted, F.col("after")).alias("after")).where(F.col("company_id").isNotNull())


def merge_fields(table: DataFrame, images: DataFrame, key: str, fields: list[tuple[str, str]]) -> DataFrame:
    """``table`` (key and ``fields``) after all changes, field by field: an upsert sets what its image carries, nulls
    included, and keeps the rest; a delete removes the row, and a later upsert begins an empty one.

    Changes are reduced to one row per key before the join: the last delete, and the last value of every field."""
    at = _order()
    carried = [F.max_by(F.struct(F.try_variant_get(F.col("after"), f"$.{f}", t).alias("value"), at.alias("at")),
                        F.when(J.get_variant(F.col("after"), f"$.{f}").isNotNull(), at)).alias(f"_new_{f}") for f, t in fields]
    last = images.groupBy(key).agg(F.max(F.when(F.col("deleted"), at)).alias("_gone"), F.max(F.when(~F.col("deleted"), at)).alias("_put"), *carried)
    since = lambda c: F.col(c).isNotNull() & (F.col("_gone").isNull() | (F.col(c) > F.col("_gone")))
    rows = table.select(key, *[f for f, _ in fields]).join(last, key, "full").where(since("_put") | F.col("_gone").isNull())
    return rows.select(key, *[F.when(since(f"_new_{f}.at"), F.col(f"_new_{f}.value")).when(F.col("_gone").isNull(), F.col(f)).alias(f) for f, _ in fields])


def company_state(decoded: DataFrame) -> DataFrame:
    return latest_state(company_events(decoded), "company_id", [f for f, _ in COMPANY_FIELDS])


# ---- jobs over a table folder -------------------------------------------------------------

def decode_changes_job(spark, root: str) -> DataFrame:
    return split_changes(Tables(spark, root).changes, scratch_path(spark, "change-quarantine"))


def cdc_file_index_job(spark, root: str) -> DataFrame:
    return file_documents(file_state(decode(Tables(spark, root).changes)))


def cdc_query_index_job(spark, root: str) -> DataFrame:
    return query_documents(query_state(decode(Tables(spark, root).changes)))


def company_table_mirror_job(spark, root: str) -> DataFrame:
    return live(company_state(decode(Tables(spark, root).changes))).select(
        "company_id", "name", "capital", "phone")
