"""Jobs that write: a second run on the same input adds nothing, and new input is read."""

import datetime as dt
import shutil
import tempfile
from decimal import Decimal

import pytest
from tallyframe.plans import  streams
from tallyframe.sources.schemas import ACCOUNTS, EXCHANGE_RATES, TRANSACTIONS
from tallyframe.sources.versioned import job_tables
from tests.oracle import assert_same


def test_streams_read_a_replaced_file(spark, sf0001, sf001):
    folder = tempfile.mkdtemp(prefix="replaced-", dir="/tmp")
    for source in (sf0001, sf001):
        shutil.copyfile(f"{source}/transactions.parquet", f"{folder}/transactions.parquet")
        assert_same(streams.run_streaming_hourly_volume(spark, folder), source, streams.STREAMING_HOURLY_VOLUME_SQL)


def test_a_failing_read_of_the_commit_log_raises(spark, scratch, monkeypatch):
    store = job_tables(spark, "broken", scratch)
    assert store.current("employees") is None

    def fail(*_):
        raise OSError("storage fault")

    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.first", fail)
    store.publish({"t": spark.range(1)})
    with pytest.raises(OSError):
        store.current("employees")
