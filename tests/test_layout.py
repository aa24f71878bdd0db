"""How many files a lookup has to read when rows lie along a curve."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tallyframe.plans import ingest
from tallyframe.sources.layout import curve_frame
from tallyframe.sources.tables import Tables
from tests.oracle import assert_same


def share_read(files, column, values):
    """Mean share of files whose smallest and largest value of a column enclose a value."""
    spans = []
    for file in files:
        metadata = pq.ParquetFile(file.removeprefix("file://")).metadata
        groups = [metadata.row_group(k).column(metadata.schema.names.index(column)).statistics for k in range(metadata.num_row_groups)]
        known = [g for g in groups if g is not None and g.has_min_max]
        spans.append((min(g.min for g in known), max(g.max for g in known)) if known else None)
    return sum(sum(span is not None and span[0] <= v <= span[1] for span in spans) / len(spans) for v in values) / len(values)


def test_lookups_by_each_column_skip_most_files(spark, sf001, scratch):
    tx = Tables(spark, sf001).transactions
    written = ingest.write_lookup_transactions(spark, tx, f"{scratch}/lookup", rows_per_file=100)
    sorted_path = f"{scratch}/sorted-by-sender"
    tx.repartitionByRange("from_account_id").sortWithinPartitions("from_account_id").write.option("maxRecordsPerFile", 100).parquet(sorted_path)
    by_sender = spark.read.parquet(sorted_path).inputFiles()
    for column in ingest.LOOKUP_COLUMNS:
        values = [r[0] for r in tx.filter(f"{column} is not null and transaction_id % 97 = 0").select(column).distinct().orderBy(column).collect()][::20]
        values = [v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in values]
        share = share_read(written.inputFiles(), column, values)
        assert share < 0.4
    assert share_read(by_sender, "created_at", values) > 2 * share


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_rows_stay_the_same(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(ingest.run_transactions_lookup_layout(spark, tables_dir), tables_dir, ingest.TRANSACTIONS_LOOKUP_LAYOUT_SQL)


def test_odd_columns(spark):
    df = spark.createDataFrame([(None, 1), (5, 1), (5, 1), (None, None)], "a long, b long")
    assert sorted(map(str, curve_frame(df, ["a", "b"]).collect())) == sorted(map(str, df.collect()))
    assert curve_frame(df.select("a").filter("a is null"), ["a"]).count() == 2
    assert curve_frame(df.limit(0), ["a", "b"]).count() == 0
