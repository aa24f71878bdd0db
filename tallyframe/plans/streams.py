"""Streaming jobs run to completion over a folder of tables.

Each run drains the transaction file with an ``availableNow`` trigger and
returns the final result.  A run reads everything anew, in a folder of its own
in the workspace; pass ``place`` to resume where an earlier run with the same
folder stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans.banking import FLAG_HOURLY_BURST_SQL
from tallyframe.session import fresh_name, workspace_root
from tallyframe.streaming import jobs


def _fresh_place(spark: SparkSession, job: str) -> str:
    return f"{workspace_root(spark)}/streams/{fresh_name(job)}"


def run_transactions_stream_ingest(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    base = place or _fresh_place(spark, "transactions_stream_ingest")
    source = jobs.table_file_glob(tables_dir, "transactions")
    jobs.start_ingest(spark, source, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return jobs.read_ingested(spark, f"{base}/table")


TRANSACTIONS_STREAM_INGEST_SQL = "SELECT DISTINCT * FROM transactions"


def run_streaming_hourly_volume(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    base = place or _fresh_place(spark, "streaming_hourly_volume")
    source = jobs.table_file_glob(tables_dir, "transactions")
    jobs.start_hourly_volume(spark, source, f"{base}/tables", f"{base}/checkpoint").awaitTermination()
    return jobs.read_hourly_volume(spark, f"{base}/tables")


STREAMING_HOURLY_VOLUME_SQL = """
WITH tx AS (SELECT DISTINCT * FROM transactions WHERE status = 'completed' AND created_at IS NOT NULL)
SELECT CAST(date_trunc('hour', created_at) AS TIMESTAMPTZ) AS hour_start, currency, count(*) AS tx_count,
       CAST(sum(amount_kzt) AS DECIMAL(28,2)) AS volume_kzt
FROM tx GROUP BY 1, 2
"""


def run_streaming_hourly_burst_alerts(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    base = place or _fresh_place(spark, "streaming_hourly_burst_alerts")
    source = jobs.table_file_glob(tables_dir, "transactions")
    jobs.start_burst_alerts(spark, source, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return jobs.read_burst_alerts(spark, f"{base}/alerts")


STREAMING_HOURLY_BURST_ALERTS_SQL = FLAG_HOURLY_BURST_SQL
