"""Physical layouts that let filters skip data.

``clustered_write`` range-partitions rows by the directory key and then by
the clustering keys, sorts within each task, and writes Hive-style
directories.  Range partitioning splits a large directory value (a busy day,
or the NULL day) across several tasks by the clustering key, and every file
is sorted, so Parquet row-group statistics on the clustering keys stay
narrow: a lookup of one account's recent rows reads few row groups.  Bloom
filters on equality keys are written as Parquet options.

``curve_frame`` serves lookups by any of several columns.  Sorted by one column,
rows are scattered in all others; along a space-filling curve each file covers a
narrow range of every column.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clustered_frame(df: DataFrame, partition_by: list[str], cluster_by: list[str]) -> DataFrame:
    """Rows arranged for a clustered write (range partitioned, sorted within tasks)."""
    keys = partition_by + cluster_by
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def clustered_write(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    cluster_by: list[str],
    bloom_columns: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    writer = clustered_frame(df, partition_by, cluster_by).write.mode(mode)
    for c in bloom_columns or []:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.partitionBy(*partition_by).parquet(path)


def curve_frame(df: DataFrame, columns: list[str], bits: int = 8) -> DataFrame:
    """Rows arranged along a Z-order curve over numbers or times (range partitioned, sorted within tasks).

    Each column is cut into up to ``2 ** bits`` ranges with about equally many
    rows, so a frequent value takes up one range and not the whole column; nulls
    lie at the end.  Only the cut points reach the driver.
    """
    least = df.select(*(F.min(c).cast("decimal(38, 6)").alias(c) for c in columns)).first()
    # Large ids differ only in digits that a double would lose, so distances from the least value are used.
    distance = {c: (F.col(c).cast("decimal(38, 6)") - F.lit(least[c])).cast("double") for c in columns}
    values = {f"_{c}": F.coalesce(distance[c], F.lit(float("nan"))) for c in columns}
    shares = [k / 2**bits for k in range(1, 2**bits)]
    cuts = df.select(*(F.percentile_approx(distance[c], shares, 100 * 2**bits).alias(c) for c in columns)).first()
    splits = [[-float("inf"), *sorted(set(cuts[c] or [0.0])), float("inf")] for c in columns]
    ranges = [f"_range_{c}" for c in columns]
    placed = Bucketizer(splitsArray=splits, inputCols=list(values), outputCols=ranges, handleInvalid="keep").transform(df.withColumns(values))
    position = F.lit(0).cast("long")
    for j, name in enumerate(ranges):
        place = F.least(F.col(name).cast("long"), F.lit(2**bits - 1))
        for k in range(bits):
            bit = F.shiftright(place, k).bitwiseAND(F.lit(1))
            position = position + F.shiftleft(bit, k * len(columns) + j)
    arranged = placed.withColumn("_position", position).repartitionByRange("_position", *columns).sortWithinPartitions("_position", *columns)
    return arranged.select(df.columns)
