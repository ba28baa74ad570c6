"""Streaming ingestion: files arriving in a landing folder give the same
tables as the batch jobs, and a restart picks up only new files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skein.plans import events as E
from skein.sources.events import events_from_lines
from skein.streaming.events import run_daily_actor_counts, run_event_stream


def _land(spark, lines, folder, files):
    for i, name in enumerate(files):
        part = lines.filter(F.col("source_file") == name).coalesce(1)
        out = f"{folder}/_tmp_{i}"
        part.write.mode("overwrite").parquet(out)
        for j, f in enumerate(sorted(x for x in os.listdir(out) if x.endswith(".parquet"))):
            dst = f"{folder}/files/{name}.{j}.parquet"
            os.makedirs(os.path.dirname(dst), exist_ok=True)
            os.link(f"{out}/{f}", dst)
            os.utime(dst, (1_600_000_000 + i, 1_600_000_000 + i))


def _expected_latest(events):
    return {r.global_event_id: (r.date_added, r.source_file, r.line_no) for r in
            events.groupBy("global_event_id").agg(
                F.max(F.struct("date_added", "source_file", "line_no")).alias("m"))
            .select("global_event_id", "m.*").collect()}


def test_stream_matches_batch_and_restarts(spark, odd, tmp_path):
    # The odd tables hold deliberately malformed lines; they must land in the quarantine.
    lines = E.load_lines(spark, odd)
    files = [r[0] for r in lines.select("source_file").distinct().orderBy("source_file").collect()]
    first, rest = files[: len(files) // 2], files[len(files) // 2:]
    root = str(tmp_path)
    _land(spark, lines, root, first)
    run_event_stream(spark, f"{root}/files", f"{root}/out", files_per_batch=64)
    counts1 = run_daily_actor_counts(spark, f"{root}/files", f"{root}/counts", files_per_batch=64)
    part = events_from_lines(lines.filter(F.col("source_file").isin(first)))
    assert counts1.count() == part.select("day", "actor1_code").distinct().count()
    _land(spark, lines, root, rest)
    table = run_event_stream(spark, f"{root}/files", f"{root}/out", files_per_batch=64)
    counts = run_daily_actor_counts(spark, f"{root}/files", f"{root}/counts", files_per_batch=64)
    events = events_from_lines(lines)
    got = {r.global_event_id: (r.date_added, r.source_file, r.line_no) for r in table.collect()}
    assert got == _expected_latest(events)
    want = {(r.day, r.actor1_code): r.n for r in events.groupBy("day", "actor1_code")
            .agg(F.countDistinct("global_event_id").alias("n")).collect()}
    assert {(r.day, r.actor1_code): r.events for r in counts.collect()} == want
    rejects = spark.read.parquet(f"{root}/out/rejects")
    assert rejects.count() == lines.count() - events.count()


def _backlog(spark, sf001, tmp_path):
    """Many small files that wait in the landing folder."""
    E.load_lines(spark, sf001).repartition(40).write.parquet(f"{tmp_path}/files")
    return f"{tmp_path}/files", f"{tmp_path}/out"


def test_daily_counts_take_a_backlog_of_small_files_at_once(spark, sf001, tmp_path):
    landing, out = _backlog(spark, sf001, tmp_path)
    counts = run_daily_actor_counts(spark, landing, out)
    want = events_from_lines(E.load_lines(spark, sf001)).select("day", "actor1_code", "global_event_id").distinct()
    assert counts.agg(F.sum("events")).first()[0] == want.count()
    assert os.listdir(f"{out}/counts/delta") == ["batch=0"]
    parts = run_daily_actor_counts(spark, landing, f"{out}/parts", files_per_batch=16)
    assert len(os.listdir(f"{out}/parts/counts/delta")) == 3
    assert sorted(parts.collect()) == sorted(counts.collect())


def test_newest_events_take_a_backlog_of_small_files_at_once(spark, sf001, tmp_path):
    landing, out = _backlog(spark, sf001, tmp_path)
    table = run_event_stream(spark, landing, out)
    got = {r.global_event_id: (r.date_added, r.source_file, r.line_no) for r in table.collect()}
    assert got == _expected_latest(events_from_lines(E.load_lines(spark, sf001)))
    assert os.listdir(f"{out}/events/delta") == ["batch=0"]
    parts = run_event_stream(spark, landing, f"{out}/parts", files_per_batch=16)
    assert sorted(parts.collect()) == sorted(table.collect())
