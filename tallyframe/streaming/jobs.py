"""Structured Streaming jobs over the transaction feed.

Transactions may arrive late by any amount and more than once (always as
identical copies), so no watermark can bound the state: deduplication keeps
every ``transaction_id`` seen in the state store (RocksDB, which keeps state on
disk instead of in executor memory), and hourly aggregates keep
every hour.  Progress, offsets and state live in the checkpoint folder, so a
stopped job resumes without loss or double counting.

* ``start_ingest``: dedupe -> Parquet file sink in append mode.  The sink's
  own commit log makes each micro-batch exactly-once.
* ``start_hourly_volume``: dedupe -> per (UTC hour, currency) count and KZT
  volume in complete mode; every micro-batch publishes the whole (small)
  result as a new table version, so a replayed batch publishes it again.
* ``start_burst_alerts``: dedupe -> per (account, UTC hour) counts in update
  mode; every micro-batch writes the keys over the limit into its own folder
  of an alert log (a replay overwrites that folder).  Counts only grow, so
  the final alert list is the largest count logged per key.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.scalar import utc_hour
from tallyframe.session import pin_utc
from tallyframe.sources.schemas import TRANSACTIONS
from tallyframe.sources.versioned import VersionedTables

BURST_LIMIT = 10
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def transaction_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of transaction files under ``source`` (a folder or a glob), declared schema."""
    pin_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_file_glob(tables_dir: str, name: str) -> str:
    """A glob naming one table file, for folders that hold one file per table."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    stream = transaction_stream(spark, source, max_files).dropDuplicates(["transaction_id"])
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """Rows committed by the file sink (its log lists only committed files)."""
    return spark.read.schema(TRANSACTIONS).parquet(target)


def hourly_volume(stream: DataFrame) -> DataFrame:
    completed = stream.filter((F.col("status") == "completed") & F.col("created_at").isNotNull())
    return (
        completed.dropDuplicates(["transaction_id"])
        .groupBy(utc_hour("created_at").alias("hour_start"), "currency")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount_kzt").cast("decimal(28,2)").alias("volume_kzt"))
    )


def start_hourly_volume(
    spark: SparkSession, source: str, store_root: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    store = VersionedTables(spark, store_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.publish({"hourly_volume": batch})

    agg = hourly_volume(transaction_stream(spark, source, max_files))
    writer = agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_hourly_volume(spark: SparkSession, store_root: str) -> DataFrame:
    return VersionedTables(spark, store_root).read("hourly_volume")


def hourly_sends(stream: DataFrame) -> DataFrame:
    sent = stream.filter(F.col("from_account_id").isNotNull() & F.col("created_at").isNotNull())
    return (
        sent.dropDuplicates(["transaction_id"])
        .groupBy("from_account_id", utc_hour("created_at").alias("hour_slot"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )


def start_burst_alerts(
    spark: SparkSession,
    source: str,
    alert_log: str,
    checkpoint: str,
    limit: int = BURST_LIMIT,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    def emit(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.filter(F.col("tx_count") > limit)
        alerts.write.mode("overwrite").parquet(os.path.join(alert_log, f"batch_id={batch_id}"))

    counts = hourly_sends(transaction_stream(spark, source, max_files))
    writer = counts.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_burst_alerts(spark: SparkSession, alert_log: str) -> DataFrame:
    """Final alerts: the largest logged count per (account, hour)."""
    schema = "from_account_id long, hour_slot timestamp, tx_count long, batch_id long"
    try:
        log = spark.read.schema(schema).parquet(alert_log)
    except AnalysisException:
        log = spark.createDataFrame([], schema)
    return log.groupBy("from_account_id", "hour_slot").agg(F.max("tx_count").alias("tx_count"))
