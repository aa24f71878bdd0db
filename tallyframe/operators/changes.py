"""Set-based table changes.

Spark does not UPDATE or DELETE plain Parquet, so every change is a
transformation of a snapshot: it yields the new table and the rows a SQL
``RETURNING`` clause would report.  Predicates follow SQL: a row changes only
where the predicate is TRUE; NULL leaves it alone.  Assignments are cast to
the column's type after rounding, so assigning 2.5 to an integer column
gives 3, not 2.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Change:
    """A changed table and the rows the change touched."""

    table: DataFrame
    changed: DataFrame


def _true(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def assign(value: Column, dtype: T.DataType) -> Column:
    """Assignment cast: integers and decimals round half away from zero first."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return F.round(value, 0).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        return F.round(value, dtype.scale).cast(dtype)
    return value.cast(dtype)


def update_where(df: DataFrame, pred: Column, assignments: dict[str, Column]) -> Change:
    """``UPDATE df SET col = expr, ... WHERE pred``, all expressions over the old row.

    ``changed`` holds the old row plus ``new_<col>`` for every assigned column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    hit = _true(pred)
    new_values = {c: assign(e, types[c]) for c, e in assignments.items()}
    table = df.select(
        *[F.when(hit, new_values[c]).otherwise(F.col(c)).alias(c) if c in new_values else F.col(c) for c in df.columns]
    )
    changed = df.filter(hit).select("*", *[v.alias(f"new_{c}") for c, v in new_values.items()])
    return Change(table, changed)


def delete_where(df: DataFrame, pred: Column) -> Change:
    """``DELETE FROM df WHERE pred``; ``changed`` holds the deleted rows."""
    hit = _true(pred)
    return Change(df.filter(~hit), df.filter(hit))


def add_column(df: DataFrame, name: str, value: Column, dtype: T.DataType) -> DataFrame:
    """``ALTER TABLE ADD COLUMN`` with a value for every existing row."""
    return df.withColumn(name, assign(value, dtype))


def with_defaults(rows: DataFrame, schema: T.StructType, defaults: dict[str, Column]) -> DataFrame:
    """Shape incoming rows to ``schema``: absent columns take their default or NULL.

    A column given explicitly keeps its value even when that value is NULL.
    """
    present = set(rows.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(assign(F.col(f.name), f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(assign(defaults[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def insert_rows(df: DataFrame, rows: DataFrame) -> Change:
    """``INSERT``: append rows already shaped to the table's schema."""
    return Change(df.unionByName(rows), rows)


def insert_if_absent(df: DataFrame, rows: DataFrame, keys: list[str]) -> Change:
    """Insert only rows whose key values no existing row holds (exact match)."""
    fresh = rows.join(df.select(*keys).distinct(), keys, "left_anti")
    return Change(df.unionByName(fresh), fresh)


def split_by_predicate(rows: DataFrame, pred: Column) -> tuple[DataFrame, DataFrame]:
    """(rows the predicate accepts, rows it rejects); NULL rejects, as a view's CHECK OPTION does."""
    ok = _true(pred)
    return rows.filter(ok), rows.filter(~ok)


def assign_keys(existing: DataFrame, rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Fill ``key`` for new rows: the largest existing key plus their position in ``order``.

    Like a SERIAL column, but computed for a whole batch at once with a global
    index (no single-task window); the same input gives the same keys.
    """
    from tallyframe.operators.ordering import SortKey, with_global_index

    top = F.coalesce(existing.agg(F.max(key)).scalar(), F.lit(0))
    indexed = with_global_index(rows.drop(key) if key in rows.columns else rows, [SortKey(c) for c in order], "_pos")
    return indexed.withColumn(key, (top + F.col("_pos") + 1).cast("long")).drop("_pos")
