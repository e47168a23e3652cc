"""Streaming jobs over the tap-in feed.

The feed is read as a file stream in arrival order. Every job keeps its
progress in a checkpoint folder, so a stop and a restart resume where the
last committed micro-batch ended:

* **admission** runs each micro-batch through the batch operator with
  ``foreachBatch``: the batch is judged against the trips of the committed
  earlier batches, and the batch's trips and verdicts are written into
  folders of its own batch id (verdicts last, as the commit). A re-run of a
  batch after a failure writes a new attempt beside the old one, and requests
  that already have a verdict – replays – are skipped. Late rows of any age
  are judged like the others: no watermark drops them.
* **fares** de-duplicates ``seq`` in the streaming state store, prices each
  request with a stream–static join and appends to a Parquet sink, which
  commits exactly once per batch.
* **daily entries** de-duplicates ``seq`` in the state store, keeps running
  counts per (station, day) in the streaming aggregation state and upserts
  the changed counts into a versioned table with ``foreachBatch``.

De-duplicating ``seq`` without a watermark keeps every ``seq`` in the state
store: replays may come any time later and must still be recognised. The
state is keyed by ``seq`` and spread over the state-store partitions.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.journeys import TRIP_COLS, journey_fares
from farebox.plans.common import out_folder, tables_of
from farebox.plans.feed_jobs import admit_increment, all_verdicts
from farebox.sources.tables import TABLES


def read_feed_stream(spark: SparkSession, feed_path: str, files_per_batch: int | None = None,
                     file_filter: str | None = None) -> DataFrame:
    """The journey feed as a stream of the Parquet files in folder
    ``feed_path`` (optionally only those matching ``file_filter``), oldest
    file first, with the declared schema."""
    reader = spark.readStream.schema(TABLES["journey"].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(feed_path)


def _run(query_writer, available_now: bool = True):
    q = query_writer.trigger(availableNow=True).start() if available_now else query_writer.start()
    q.awaitTermination()
    return q


def admit_stream(spark: SparkSession, tables_dir: str, feed_path: str, state_dir: str,
                 files_per_batch: int | None = None, file_filter: str | None = None) -> DataFrame:
    """Admit the feed continuously; returns all verdicts written so far."""
    t = tables_of(spark, tables_dir, "rider", "station")

    def judge_batch(batch: DataFrame, batch_id: int) -> None:
        admit_increment(spark, t, batch.select(*TRIP_COLS), state_dir, run=batch_id)

    writer = (
        read_feed_stream(spark, feed_path, files_per_batch, file_filter)
        .writeStream.foreachBatch(judge_batch)
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
    )
    _run(writer)
    return all_verdicts(spark, state_dir)


def fares_stream(spark: SparkSession, tables_dir: str, feed_path: str, state_dir: str,
                 files_per_batch: int | None = None, file_filter: str | None = None) -> DataFrame:
    """Price every request as it arrives; returns the fare table so far."""
    t = tables_of(spark, tables_dir, "station", "fare_zone")
    requests = read_feed_stream(spark, feed_path, files_per_batch, file_filter).select(*TRIP_COLS).dropDuplicates(["seq"])
    priced = journey_fares(requests, t["station"], t["fare_zone"])
    writer = (
        priced.writeStream.format("parquet")
        .option("path", f"{state_dir}/fares")
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
        .outputMode("append")
    )
    _run(writer)
    return spark.read.parquet(f"{state_dir}/fares")


def latest_entries(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The (station, day, entries) table: the newest committed count of every key.

    Only attempts with a mark below ``committed`` count, so what a failed
    attempt left is ignored.
    """
    try:
        marks = spark.read.parquet(f"{state_dir}/committed")
    except AnalysisException:
        return None
    chosen = marks.groupBy("version").agg(F.min("attempt").alias("attempt"))
    counts = spark.read.parquet(f"{state_dir}/entries").join(chosen, ["version", "attempt"], "left_semi")
    return counts.groupBy("station", "day").agg(F.max_by("entries", "version").alias("entries"))


def daily_entries_stream(spark: SparkSession, feed_path: str, state_dir: str,
                         files_per_batch: int | None = None, file_filter: str | None = None) -> DataFrame:
    """Running departures per (station, day), upserted batch by batch."""
    rows = (
        read_feed_stream(spark, feed_path, files_per_batch, file_filter)
        .where(F.col("email").isNotNull() & F.col("station_start").isNotNull())
        .select("seq", F.col("station_start").alias("station"), F.to_date("time_start").alias("day"))
        .dropDuplicates(["seq"])
    )
    counts = rows.groupBy("station", "day").agg(F.count(F.lit(1)).alias("entries"))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        # The aggregation state holds the full running count, so the newest row
        # of a key is its count. A re-run of a batch writes a new attempt.
        place = f"version={batch_id}/attempt=a{uuid.uuid4().hex}"
        fresh = changed.select("station", "day", F.col("entries").cast("long").alias("entries"))
        fresh.write.parquet(f"{state_dir}/entries/{place}")
        spark.range(1).coalesce(1).write.parquet(f"{state_dir}/committed/{place}")

    writer = (
        counts.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", f"{state_dir}/_checkpoint")
    )
    _run(writer)
    latest = latest_entries(spark, state_dir)
    if latest is None:
        return spark.createDataFrame([], "station bigint, day date, entries bigint")
    return latest


def _feed_of(tables_dir: str) -> str:
    """The journey table as a stream source, whether it is one file or a folder of files."""
    return f"{tables_dir}/{{journey.parquet}}"


def journey_admission_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed of ``tables_dir`` through admission."""
    state = out_folder(spark, "journey_admission_stream", out_dir)
    return admit_stream(spark, tables_dir, _feed_of(tables_dir), state).orderBy("seq")


def journey_fares_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed of ``tables_dir`` through the fare rule."""
    state = out_folder(spark, "journey_fares_stream", out_dir)
    return fares_stream(spark, tables_dir, _feed_of(tables_dir), state)


def station_daily_entries_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed of ``tables_dir`` into running daily departures."""
    state = out_folder(spark, "station_daily_entries_stream", out_dir)
    return daily_entries_stream(spark, _feed_of(tables_dir), state)


# Reference SQL (DuckDB) for the final state of the daily entries table.
STATION_DAILY_ENTRIES_SQL = """
SELECT station_start AS station, CAST(time_start AS DATE) AS day, count(DISTINCT seq)::BIGINT AS entries
FROM journey WHERE email IS NOT NULL AND station_start IS NOT NULL
GROUP BY 1, 2
"""
