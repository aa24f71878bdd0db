"""Bulk constraint validation.

Rules are evaluated over whole tables instead of per inserted row.  Each
check yields violation rows; ``first_failure`` ranks several rules per row
in a fixed order and keeps the first that fails, in one projection.

* Row rules (CHECK, NOT NULL, length bounds) are one ``select`` per table:
  every failing rule name goes into an array that is exploded, so a table is
  scanned once however many rules it has.
* Keys (UNIQUE, PRIMARY KEY) are partial aggregates on the key, joined back
  to the rows when the violation is reported per row.
* References (FOREIGN KEY) are anti joins of the non-NULL child values
  against the parent keys.

SQL three-valued logic applies: a CHECK fails only when it is FALSE, NULL
keys never clash, NULL references pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_VIOLATION = "23514"
NOT_NULL_VIOLATION = "23502"
UNIQUE_VIOLATION = "23505"
FOREIGN_KEY_VIOLATION = "23503"
STRING_TOO_LONG = "22001"


@dataclass(frozen=True)
class Rule:
    """A named row rule: ``failed`` is TRUE exactly when the row breaks it."""

    name: str
    failed: Column
    sqlstate: str


def check_rule(name: str, predicate: Column) -> Rule:
    """CHECK (predicate): fails only when the predicate is FALSE."""
    return Rule(name, F.coalesce(~predicate, F.lit(False)), CHECK_VIOLATION)


def not_null_rule(column: str) -> Rule:
    return Rule(column, F.col(column).isNull(), NOT_NULL_VIOLATION)


def length_rule(column: str, limit: int) -> Rule:
    return Rule(column, F.coalesce(F.length(column) > limit, F.lit(False)), STRING_TOO_LONG)


def row_violations(df: DataFrame, key: str, rules: list[Rule], label: str = "rule") -> DataFrame:
    """(row_key, label, sqlstate) for every rule each row breaks, one scan."""
    failing = F.filter(
        F.array(*[F.when(r.failed, F.struct(F.lit(r.name).alias("n"), F.lit(r.sqlstate).alias("s"))) for r in rules]),
        lambda x: x.isNotNull(),
    )
    return df.select(F.col(key).alias("row_key"), F.explode(failing).alias("_v")).select(
        "row_key", F.col("_v.n").alias(label), F.col("_v.s").alias("sqlstate")
    )


def first_failure(rules: list[Rule]) -> tuple[Column, Column]:
    """(rule name, sqlstate) of the first rule in order that fails, else NULLs."""
    name = F.lit(None).cast("string")
    state = F.lit(None).cast("string")
    for r in reversed(rules):
        name = F.when(r.failed, F.lit(r.name)).otherwise(name)
        state = F.when(r.failed, F.lit(r.sqlstate)).otherwise(state)
    return name, state


def duplicated_values(df: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` value is held by at least two rows.

    Columns: row_key, value, occurrences.  Repeated identical rows count
    each time.
    """
    vals = df.filter(F.col(column).isNotNull()).select(F.col(key).alias("row_key"), F.col(column).alias("value"))
    counts = vals.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    return vals.join(counts, "value").select("row_key", "value", "occurrences")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Primary-key breaches: repeated key values (23505) and NULL keys (23502)."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
        "key_value",
        "row_count",
        F.when(F.col("key_value").isNull(), F.lit(NOT_NULL_VIOLATION)).otherwise(F.lit(UNIQUE_VIOLATION)).alias("sqlstate"),
    )


def missing_references(child: DataFrame, child_key: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key.

    Columns: row_key, missing_value.
    """
    refs = child.filter(F.col(column).isNotNull()).select(
        F.col(child_key).alias("row_key"), F.col(column).alias("missing_value")
    )
    keys = parent.select(F.col(parent_key).alias("missing_value"))
    return refs.join(keys, "missing_value", "left_anti").select("row_key", "missing_value")


def reference_exists(parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Distinct parent keys with a TRUE flag column, for left joins that test existence."""
    return parent.select(F.col(parent_key).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))
