"""Streaming ingestion of news-event export files.

Export files land in a folder as they arrive (one file per export, holding
``source_file, line_no, line`` rows).  Both jobs read that folder with
``readStream``, parse lines exactly as the batch job does, keep their state
in the shared folder, and write results to keyed tables from ``foreachBatch``.
Each micro-batch writes what it adds as a delta named by its batch id, overwriting
on replay, and readers merge the deltas per key, so a restart after a failure
neither loses nor doubles anything, and the final table is the same whatever the
arrival order.  Lines that arrive months after their event day still count, so what
must be remembered grows with the number of keys; it lies in Parquet files, not in
the memory of the executors.  Batches are cut by size, so a long backlog of small
files takes few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.sources.events import events_from_lines, rejected_lines

LINE_SCHEMA = "source_file string, line_no bigint, line string"
EVENT_COLUMNS = ["global_event_id", "day", "actor1_code", "actor2_code", "event_code",
                 "num_mentions", "date_added", "source_file", "line_no"]
VERSION = ["date_added", "source_file", "line_no"]
#: Bytes of files in one micro-batch.
BATCH_BYTES = 2 << 30


def _line_stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(LINE_SCHEMA).option(*limit).parquet(landing)


def newest_versions(events: DataFrame) -> DataFrame:
    """The newest version of each event."""
    latest = events.groupBy("global_event_id").agg(
        F.max(F.struct(*VERSION, *[c for c in EVENT_COLUMNS if c not in VERSION])).alias("_v"))
    return latest.select(*[F.col(f"_v.{c}").alias(c) for c in EVENT_COLUMNS])


def run_event_stream(spark: SparkSession, landing: str, out_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Keep the newest version of each event (greatest date_added, then
    source_file, then line_no) as files stream in; invalid lines go to a
    quarantine.  Runs until the landing folder is drained, then returns the
    events table."""
    lines = _line_stream(spark, landing, files_per_batch)
    rejects = (rejected_lines(lines).writeStream.format("parquet")
               .option("checkpointLocation", f"{out_dir}/_checkpoints/rejects")
               .option("path", f"{out_dir}/rejects").trigger(availableNow=True).start())

    def write(batch: DataFrame, batch_id: int) -> None:
        newest_versions(batch).write.mode("overwrite").parquet(f"{out_dir}/events/delta/batch={batch_id}")

    upsert = (events_from_lines(lines).select(*EVENT_COLUMNS).writeStream
              .option("checkpointLocation", f"{out_dir}/_checkpoints/events")
              .foreachBatch(write).trigger(availableNow=True).start())
    upsert.awaitTermination()
    rejects.awaitTermination()
    return newest_versions(spark.read.parquet(f"{out_dir}/events/delta"))


def run_daily_actor_counts(spark: SparkSession, landing: str, out_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Distinct events per (event day, actor1 code), kept current as files
    stream in.  Each batch stores the (day, actor, event id) that no earlier batch
    had, so repeated lines and re-sent versions count once, and adds their number
    to the counts."""
    keys = ["day", "actor1_code", "global_event_id"]
    events = events_from_lines(_line_stream(spark, landing, files_per_batch)).select(*keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        session, seen, new = batch.sparkSession, f"{out_dir}/seen", batch.distinct()
        if batch_id:
            # A repeated batch may find what its first attempt stored.
            earlier = session.read.parquet(seen).filter(F.col("batch") < batch_id)
            new = new.join(earlier, [new[k].eqNullSafe(earlier[k]) for k in keys], "left_anti")
        new.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        stored = session.read.schema(new.schema).parquet(f"{seen}/batch={batch_id}")
        (stored.groupBy("day", "actor1_code").agg(F.count(F.lit(1)).alias("events"))
         .write.mode("overwrite").parquet(f"{out_dir}/counts/delta/batch={batch_id}"))

    q = (events.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/counts")
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    return (spark.read.parquet(f"{out_dir}/counts/delta").groupBy("day", "actor1_code")
            .agg(F.sum("events").alias("events")))
