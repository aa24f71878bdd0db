"""Streaming jobs: final results equal the batch answers, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from tallyframe.plans import banking as B
from tallyframe.plans import streams as S
from tallyframe.streaming import jobs
from tests.oracle import assert_same


def _split_feed(src_dir: str, parts: int) -> tuple[str, list[str]]:
    """Cut the transactions file into several files (with its repeated rows) to feed a stream."""
    table = pq.read_table(os.path.join(src_dir, "transactions.parquet"))
    staging = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    files = []
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return staging, files


def _restarted(spark, src_dir, start, read):
    staging, files = _split_feed(src_dir, 6)
    source = tempfile.mkdtemp(prefix="source-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for f in files[:3]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    start(spark, source, work, max_files=1).awaitTermination()
    for f in files[3:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    start(spark, source, work, max_files=2).awaitTermination()
    return read(spark, work)


def test_stream_ingest_exactly_once_across_restart(spark, sf001):
    out = _restarted(
        spark,
        sf001,
        lambda s, src, w, max_files: jobs.start_ingest(s, src, f"{w}/t", f"{w}/c", max_files=max_files),
        lambda s, w: jobs.read_ingested(s, f"{w}/t"),
    )
    assert_same(out, sf001, S.TRANSACTIONS_STREAM_INGEST_SQL)


def test_hourly_volume_across_restart(spark, sf001):
    out = _restarted(
        spark,
        sf001,
        lambda s, src, w, max_files: jobs.start_hourly_volume(s, src, f"{w}/t", f"{w}/c", max_files=max_files),
        lambda s, w: jobs.read_hourly_volume(s, f"{w}/t"),
    )
    assert_same(out, sf001, S.STREAMING_HOURLY_VOLUME_SQL)


def test_burst_alerts_across_restart(spark, sf001):
    out = _restarted(
        spark,
        sf001,
        lambda s, src, w, max_files: jobs.start_burst_alerts(s, src, f"{w}/a", f"{w}/c", max_files=max_files),
        lambda s, w: jobs.read_burst_alerts(s, f"{w}/a"),
    )
    assert_same(out, sf001, B.FLAG_HOURLY_BURST_SQL)


def test_registered_runs_match_batch_answers(spark, odd_dir):
    assert_same(S.run_transactions_stream_ingest(spark, odd_dir), odd_dir, S.TRANSACTIONS_STREAM_INGEST_SQL)
    assert_same(S.run_streaming_hourly_volume(spark, odd_dir), odd_dir, S.STREAMING_HOURLY_VOLUME_SQL)
    assert_same(S.run_streaming_hourly_burst_alerts(spark, odd_dir), odd_dir, S.STREAMING_HOURLY_BURST_ALERTS_SQL)
