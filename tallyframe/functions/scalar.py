"""Scalar column helpers.

* ``round_half_up`` rounds decimals half away from zero (Spark's ``round`` on
  decimals does this; ``bround`` would round half to even) and casts to the
  target type, so an assignment to an integer or money column rounds instead
  of truncating.
* ``full_name`` joins first and last name with one space and is NULL when
  either part is NULL (strict ``||`` concatenation).
* ``completed_years`` counts completed years between two dates the way SQL
  ``AGE`` does: a 29 February start completes a year on 1 March.
* Dates and hours are UTC; the session is pinned to UTC by the loaders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int, precision: int) -> Column:
    """Round half away from zero to ``scale`` places, as ``decimal(precision, scale)``."""
    return F.round(col_of(c), scale).cast(T.DecimalType(precision, scale))


def money(c: Column | str) -> Column:
    """Round to cents as ``decimal(18,2)``."""
    return round_half_up(c, 2, 18)


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """``first || ' ' || last``; NULL if either part is NULL."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC (the session zone is UTC)."""
    return F.to_date(col_of(ts))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC clock hour of a timestamp."""
    return F.date_trunc("hour", col_of(ts))


def completed_years(as_of: Column, start: Column) -> Column:
    """Whole years from ``start`` to ``as_of``.

    ``year(as_of) - year(start)``, minus one when ``as_of``'s (month, day)
    comes before ``start``'s.  Later starts give negative values by the same
    formula.
    """
    before = (F.month(as_of) < F.month(start)) | (
        (F.month(as_of) == F.month(start)) & (F.dayofmonth(as_of) < F.dayofmonth(start))
    )
    return (F.year(as_of) - F.year(start) - F.when(before, 1).otherwise(0)).cast("int")


def _groupable(data_type: T.DataType) -> bool:
    if isinstance(data_type, (T.MapType, T.VariantType)):
        return False
    if isinstance(data_type, T.StructType):
        return all(_groupable(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _groupable(data_type.elementType)
    return True


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key when rows sharing a key are identical copies.

    Identical copies make one row per key the same as one row per distinct
    row, so the dedupe groups on every column: a hash aggregate with a
    map-side partial phase that drops copies before the shuffle.  Deduping on
    the key alone would carry the other columns through ``first()``, whose
    string buffers force a sort-based aggregate on both sides of the shuffle.
    Frames with columns that cannot be grouped (maps, variants) dedupe on
    ``keys``.  Apply filters and projections before calling it; they commute
    with dropping identical copies and shrink the shuffle.
    """
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(list(keys))


def json_text_of(value: Column) -> Column:
    """JSON text of a variant value (numbers and booleans as written)."""
    return F.to_json(value)


def concat_lenient(*parts: Column | str) -> Column:
    """``concat()`` that skips NULL parts (Spark's ``concat`` returns NULL instead)."""
    return F.concat_ws("", *[col_of(p) for p in parts])


def format_lenient(template: str, *args: Column | str) -> Column:
    """``%s`` formatting where a NULL argument prints as empty text, not ``null``."""
    return F.format_string(template, *[F.coalesce(col_of(a).cast("string"), F.lit("")) for a in args])


def md5_key64(text: Column | str) -> Column:
    """Signed 64-bit key from the first 16 hex digits of the MD5 digest of ``text``."""
    return F.conv(F.substring(F.md5(col_of(text)), 1, 16), 16, -10).cast("long")
