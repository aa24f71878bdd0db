"""Index of the audit trail: which entries held which value in which field.

Searching row images means parsing all of them.  The index has one row per
entry, image and field, sorted by field and value, so a search reads the few
row groups whose statistics enclose the value.

Images are parsed in Python: Spark reads JSON numbers with an exponent or many
digits as doubles, and the index promises exact values.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import Tables
from tallyframe.sources.versioned import job_tables

INDEX_SCHEMA = "log_id long, image string, field string, kind string, value string"
_INDEX = pa.schema([("log_id", pa.int64())] + [(c, pa.string()) for c in ("image", "field", "kind", "value")])

#: Index rows sent on at a time, and rows in a row group's worth of sorted values.
BATCH_ROWS = 20_000
ROW_GROUP_BYTES = 8 << 20
#: Audit entries whose index rows one task sorts.
TASK_ENTRIES = 50_000

#: Numbers with a longer exponent keep it, as their plain digits would fill memory.
LONGEST_EXPONENT = 4
_NUMBER = re.compile(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?)0*([0-9]*))?")


class _Number(str):
    """A JSON number as written."""


def plain_number(text: str) -> str:
    """A JSON number in plain digits, without exponent or trailing zeros: 5e5 gives 500000, -0.0 gives 0."""
    sign, whole, part, exponent_sign, exponent = _NUMBER.fullmatch(text).groups(default="")
    digits = whole + part
    if not digits.strip("0"):
        return "0"
    if len(exponent) > LONGEST_EXPONENT:
        return str(text)
    point = len(whole) + int(exponent_sign + (exponent or "0"))
    digits, point = "0" * -point + digits, max(point, 0)
    whole = digits[:point].ljust(point, "0").lstrip("0") or "0"
    part = digits[point:].rstrip("0")
    return f"{sign}{whole}.{part}" if part else sign + whole


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _storable(text: str) -> str:
    """The text with halves of surrogate pairs, which UTF-8 cannot hold, replaced."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def scalar_fields(image: str | None) -> list[tuple[str, str, str]]:
    """``(field, kind, value)`` of the top-level strings, numbers and booleans of a JSON object."""
    if image is None:
        return []
    try:
        parsed = json.loads(image, parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return []
    if not isinstance(parsed, dict):
        return []
    out = []
    for field, value in parsed.items():
        if isinstance(value, bool):
            out.append((_storable(field), "boolean", "true" if value else "false"))
        elif isinstance(value, _Number):
            out.append((_storable(field), "number", plain_number(value)))
        elif isinstance(value, str):
            out.append((_storable(field), "string", _storable(value)))
    return out


def _index_rows(batches):
    rows = []
    for batch in batches:
        for log_id, *images in zip(*(batch.column(c).to_pylist() for c in ("log_id", "old_values", "new_values"))):
            for name, image in zip(("old", "new"), images):
                rows += [(log_id, name, *found) for found in scalar_fields(image)]
            if len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX)], schema=_INDEX)
                rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX)], schema=_INDEX)


def audit_value_index(audit_log: DataFrame) -> DataFrame:
    """One row per audit entry, image (old or new) and top-level field with a scalar value, sorted by field and value.

    Rows are range partitioned by all columns, so a frequent value takes up
    several tasks, and copies of an entry meet there and are dropped without
    another shuffle.  Their number follows the entries, as index rows compress
    too well for Spark to judge by bytes what a task can sort.  A key given twice counts with its last value; null, nested
    and unreadable values give no row.
    """
    found = audit_log.select("log_id", "old_values", "new_values").mapInArrow(_index_rows, INDEX_SCHEMA)
    order = ["field", "value", "log_id", "image", "kind"]
    tasks = -(-audit_log.count() // TASK_ENTRIES) or 1
    return found.repartitionByRange(tasks, *order).distinct().sortWithinPartitions(*order)


def entries_with(index: DataFrame, field: str, value: str, image: str = "new") -> DataFrame:
    """``log_id`` of the entries whose image held the value: a text, a boolean's name, or a number in any notation."""
    number = plain_number(value) if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value) else value
    kind, held = F.col("kind"), F.col("value")
    return index.filter((F.col("field") == field) & held.isin(value, number) & (F.col("image") == image)).filter(
        F.when(kind == "number", held == number).otherwise(held == value)
    ).select("log_id")


def run_audit_value_index(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publishes the index and returns it as stored."""
    store = job_tables(spark, "audit_value_index", root)
    store.publish({"audit_value_index": audit_value_index(Tables(spark, tables_dir).audit_log)}, options={"audit_value_index": {"parquet.block.size": str(ROW_GROUP_BYTES)}})
    return store.read("audit_value_index")
