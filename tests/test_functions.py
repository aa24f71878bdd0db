"""Scalar helpers and key assignment on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyframe.functions.scalar import (
    completed_years,
    concat_lenient,
    format_lenient,
    full_name,
    md5_key64,
    money,
)
from tallyframe.operators.changes import assign_keys


def test_concat_and_format_treat_null_as_empty(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, n int")
    r = df.select(
        concat_lenient("x", "y", F.lit("z")).alias("c"),
        format_lenient("%s-%s-%s", "x", "y", "n").alias("f"),
        full_name("x", "y").alias("strict"),
    ).first()
    assert (r.c, r.f, r.strict) == ("az", "a--3", None)


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.005"),), (Decimal("-0.005"),), (Decimal("2.675"),)], "x decimal(10,3)")
    assert [r[0] for r in df.select(money("x")).collect()] == [Decimal("0.01"), Decimal("-0.01"), Decimal("2.68")]


def test_completed_years_on_29_february(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 2, 29), dt.date(2021, 2, 28)), (dt.date(2020, 2, 29), dt.date(2021, 3, 1)),
         (dt.date(2025, 1, 1), dt.date(2024, 1, 1))],
        "start date, at date",
    )
    assert [r[0] for r in df.select(completed_years(F.col("at"), F.col("start"))).collect()] == [0, 1, -1]


def test_md5_key_is_stable_and_signed_64_bit(spark):
    df = spark.createDataFrame([("KZ0001",), ("KZ0001",), ("KZ0002",)], "s string")
    keys = [r[0] for r in df.select(md5_key64("s")).collect()]
    assert keys[0] == keys[1] != keys[2]
    assert all(-(2**63) <= k < 2**63 for k in keys)


def test_assign_keys_continues_after_the_largest(spark):
    existing = spark.createDataFrame([(5,), (9,)], "id long")
    rows = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    got = {r.name: r.id for r in assign_keys(existing, rows, "id", ["name"]).collect()}
    assert got == {"a": 10, "b": 11, "c": 12}
