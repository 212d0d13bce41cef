"""Streaming jobs that keep search documents and a company mirror current from change feeds.

State: each index is a table in hash buckets, so a small batch rewrites only the buckets in which it changes
something, and only new documents are embedded.  With ``keywords`` the files' words also go to a stored inverted
index, which answers ranked searches.

Source: Kafka (``subscribe`` and ``startingOffsets=earliest``) or a folder of Parquet files with
the same columns.  Each micro-batch is decoded, invalid messages are quarantined, each
index's batch state (latest event per key) is embedded once per distinct text and merged with
the stored state by arrival order, and the new state is written before the batch's offsets
are committed.  An exception in a write fails the batch and commits nothing; a restart resumes
after the last committed batch from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papyra.operators import cdc as C
from papyra.operators.embed import embed_columns
from papyra.operators.search import answer_queries, as_clauses, keyword_terms, logged_queries, numbered_terms, term_scores
from papyra.session import checkpointed
from papyra.sources.tables import Tables
from papyra.streaming.buckets import BucketedTable
from papyra.streaming.inverted import InvertedIndex
from papyra.streaming.store import VersionedTable

CHANGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
])
SEARCH_TOPICS = (C.FILES_TOPIC, C.LOGS_TOPIC)


def change_stream(spark: SparkSession, source: str, fmt: str = "parquet", topics=SEARCH_TOPICS,
                  max_per_trigger: int | None = None, options: dict | None = None, min_per_trigger: int = 100,
                  max_delay: str = "5s") -> DataFrame:
    """A streaming DataFrame of change messages from the earliest offset.

    From Kafka, a batch starts once ``min_per_trigger`` changes wait or ``max_delay`` has passed.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
                  .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
                  .option("minOffsetsPerTrigger", min_per_trigger).option("maxTriggerDelay", max_delay))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load().select("topic", "partition", "offset",
                                   F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "key", "value")
    else:
        reader = spark.readStream.schema(CHANGES_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_per_trigger)
        raw = reader.parquet(source)
    return raw.where(F.col("topic").isin(*topics))


FILE_TEXTS = {"title": 1.0, "content": 1.0}


class SearchSync:
    """foreachBatch handler holding the file and query index state under ``state_root``."""

    def __init__(self, spark: SparkSession, state_root: str, encoder=None, keywords: bool = False):
        self.files = BucketedTable(spark, f"{state_root}/files", "id")
        self.queries = BucketedTable(spark, f"{state_root}/queries", "id")
        self.quarantine = VersionedTable(spark, f"{state_root}/quarantine")
        self.terms = InvertedIndex(spark, f"{state_root}/file_terms", "id", FILE_TEXTS, "cjk", parts=8) if keywords else None
        self.encoder = encoder

    def _embedded(self, state: DataFrame, cols: dict) -> DataFrame:
        upserted = state.where(~F.col("deleted"))
        deleted = state.where(F.col("deleted"))
        vec = embed_columns(upserted, cols, self.encoder)
        for out in cols.values():
            deleted = deleted.withColumn(out, F.lit(None).cast("array<float>"))
        return vec.unionByName(deleted)

    def _apply(self, table: BucketedTable, state: DataFrame, cols: dict, terms: InvertedIndex | None = None) -> None:
        news = table.news(state).persist()
        try:
            texts = C.current(news)
            if terms and not texts.isEmpty():
                terms.add(texts)  # first, as postings count only once the table holds their version
            table.replace(self._embedded(news, cols))
        finally:
            news.unpersist()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch.  A batch that is repeated after a failure quarantines its messages once more, under the
        same positions, and changes nothing else that is stored already."""
        decoded = C.decode(batch).persist()
        try:
            bad = decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
            if not bad.isEmpty():
                self.quarantine.append_version(bad)
            self._apply(self.files, C.file_state(decoded), {"title": "vector_title", "content": "vector_content"}, self.terms)
            self._apply(self.queries, C.query_state(decoded), {"query": "query_vector"})
            if self.terms and self.terms.segments():
                self.terms.merge(C.current(self.files.latest()))
        finally:
            decoded.unpersist()

    def documents(self) -> DataFrame:
        """(index_name, doc_id) of every live document in the newest state."""
        spark = self.files.spark
        parts = []
        f = self.files.latest()
        if f is not None:
            parts.append(C.live(f).select(F.lit("files").alias("index_name"), F.col("id").cast("string").alias("doc_id")))
        q = self.queries.latest()
        if q is not None:
            parts.append(C.live(q).select(F.lit("queries").alias("index_name"), F.col("id").alias("doc_id")))
        if not parts:
            return spark.createDataFrame([], "index_name string, doc_id string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def file_documents(self) -> DataFrame:
        f = self.files.latest()
        docs = C.live(f).withColumn("created_at", F.timestamp_micros("created_at").cast("timestamp_ntz"))
        return docs.select(*C.FILE_COLUMNS, "vector_title", "vector_content")


def start_search_sync(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str,
                      encoder=None, processing_time: str | None = "1 second", available_now: bool = False, keywords: bool = False):
    """Start the search-index sync; returns (StreamingQuery, SearchSync).

    ``processing_time`` is how often the source is asked whether a batch is due.
    """
    sink = SearchSync(spark, state_root, encoder, keywords)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(), sink


class CompanyMirror:
    """foreachBatch handler keeping the company mirror and its own outgoing change feed."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.table = BucketedTable(spark, f"{state_root}/mirror", "company_id")
        self.feed = VersionedTable(spark, f"{state_root}/feed")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = C.decode(batch.where(F.col("topic") == C.COMPANIES_TOPIC)).persist()
        try:
            self.table.replace(self.table.news(C.company_state(decoded)))
            valid = decoded.where(F.col("reason").isNull())
            ups = valid.where(F.col("kind") == "upsert").select(
                "timestamp", "partition", "offset", F.col("key"),
                F.col("after").cast("string").cast("binary").alias("value"))
            dels = valid.where(F.col("kind") == "delete").select(
                "timestamp", "partition", "offset", F.col("key"), F.lit(None).cast("binary").alias("value"))
            tombstones = batch.where((F.col("topic") == C.COMPANIES_TOPIC) & F.col("value").isNull()).select(
                "timestamp", "partition", "offset", "key", F.col("value"))
            feed = ups.unionByName(dels).unionByName(tombstones)
            self.feed.append_version(feed)  # a repeated batch passes its messages on again, as a broker would
        finally:
            decoded.unpersist()

    def rows(self) -> DataFrame:
        t = self.table.latest()
        return C.live(t).select("company_id", "name", "capital", "phone")


def start_company_mirror(spark: SparkSession, stream: DataFrame, state_root: str, checkpoint: str,
                         processing_time: str | None = "1 second", available_now: bool = False):
    sink = CompanyMirror(spark, state_root)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(), sink


def search_files(logs: DataFrame, sync: SearchSync, k: int = 10, page: int = 1) -> DataFrame:
    """Every logged file search over the files that ``sync`` (with ``keywords``) holds now: one page of ``k`` hits with
    the number of all matches.  A file matches when each term of the keyword is in its title or content."""
    queries = logged_queries(logs, "files")
    terms = keyword_terms(queries, "cjk").where(F.col("term") != "undefined")
    if not sync.terms.segments():
        return queries.select("query_id", F.lit(0).cast("bigint").alias("total_hits"), F.lit(None).cast("int").alias("rank"),
                              F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("double").alias("score"))
    terms = checkpointed(numbered_terms(terms))
    hits = term_scores(terms, sync.terms.postings(C.current(sync.files.latest()), terms), "id", FILE_TEXTS)
    return answer_queries(queries, as_clauses(terms), hits, "id", k, page).withColumnRenamed("id", "file_id")


# ---- jobs over a table folder -------------------------------------------------------------

def land_as_files(changes: DataFrame, folder: str, files: int = 4) -> str:
    """Write a change table as ``files`` Parquet files in arrival order, for a file stream."""
    (changes.select(*[f.name for f in CHANGES_SCHEMA.fields])
            .repartitionByRange(files, "timestamp", "partition", "offset")
            .write.mode("errorifexists").parquet(folder))
    return folder


def cdc_search_sync_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the sync over the whole change table, streamed file by file to completion."""
    from papyra.session import scratch_path
    from papyra.sources.tables import read_table
    work = scratch_path(spark, "cdc-search-sync")
    source = land_as_files(read_table(spark, root, "changes"), f"{work}/landed")
    stream = change_stream(spark, source, max_per_trigger=1)
    query, sink = start_search_sync(spark, stream, f"{work}/state", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    return sink.documents()


def synced_file_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep the file index from the whole change table as a stream, then answer the logged file searches from it."""
    from papyra.session import scratch_path
    t, work = Tables(spark, root), scratch_path(spark, "synced-file-search")
    source = land_as_files(t.changes, f"{work}/landed")
    query, sink = start_search_sync(spark, change_stream(spark, source, max_per_trigger=1), f"{work}/state", f"{work}/checkpoint",
                                    available_now=True, keywords=True)
    query.awaitTermination()
    return search_files(t.logs, sink)


def company_table_mirror_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the company mirror over the whole change table as a stream; returns the mirror."""
    from papyra.session import scratch_path
    from papyra.sources.tables import read_table
    work = scratch_path(spark, "company-mirror")
    source = land_as_files(read_table(spark, root, "changes"), f"{work}/landed")
    stream = change_stream(spark, source, topics=(C.COMPANIES_TOPIC,), max_per_trigger=1)
    query, sink = start_company_mirror(spark, stream, f"{work}/state", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    return sink.rows()
