"""Subquery predicates whose SQL NULL semantics a plain join does not give.

``x NOT IN (SELECT v ...)`` is TRUE only when the list is empty, or when x is
not NULL, no v is NULL and no v equals x.  A plain ``left_anti`` join keeps
NULL x and ignores NULL v, so the two list facts (empty? holds a NULL?) are
computed as scalar subqueries -- one small aggregate each, no collect -- and
combined with the anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.changes import Change


def not_in(df: DataFrame, column: str, values: DataFrame, value_column: str) -> DataFrame:
    """Rows of ``df`` for which ``column NOT IN (values.value_column)`` is TRUE."""
    v = values.select(F.col(value_column).alias("_v"))
    size = v.agg(F.count(F.lit(1))).scalar()
    holds_null = v.agg(F.count_if(F.col("_v").isNull())).scalar()
    absent = df.join(v.filter(F.col("_v").isNotNull()).distinct(), F.col(column) == F.col("_v"), "left_anti")
    return absent.filter((size == 0) | ((holds_null == 0) & F.col(column).isNotNull()))


def delete_not_in(df: DataFrame, column: str, values: DataFrame, value_column: str) -> Change:
    """``DELETE FROM df WHERE column NOT IN (subquery)``; ``changed`` holds the deleted rows."""
    doomed = not_in(df, column, values, value_column)
    keep = df.exceptAll(doomed)
    return Change(keep, doomed)
