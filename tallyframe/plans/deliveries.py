"""Loading transactions that other systems deliver into the stored history.

Lines count in the order of delivery, and each is judged against what is stored
and what was accepted before it.  That needs no loop: the holder of a
transaction_id is the stored row or else the first line that breaks no rule, and
every later line with this id either repeats the holder exactly or clashes with it.

The monthly salary summary is kept up to date from the accepted lines alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.constraints import UNIQUE_VIOLATION, first_failure, not_null_rule
from tallyframe.operators.key_filter import rows_with_likely_keys
from tallyframe.plans.banking import salary_batch_summary
from tallyframe.plans.integrity import transaction_rules
from tallyframe.session import reliable_checkpoint
from tallyframe.sources.schemas import TRANSACTIONS
from tallyframe.sources.tables import Tables, table_path
from tallyframe.sources.versioned import fresh_root, job_tables

COLUMNS = [f.name for f in TRANSACTIONS.fields]
#: Length bounds come before the first required column.
LENGTH_RULES = 3


def judged_lines(lines: DataFrame, stored: DataFrame, accounts: DataFrame) -> DataFrame:
    """``lines`` with ``outcome`` (accepted, repeated or rejected) and the first broken rule with its sqlstate."""
    known = accounts.select("account_id").distinct()
    for side in ("from", "to"):
        lines = lines.join(known.select(F.col("account_id").alias(f"{side}_account_id"), F.lit(True).alias(f"_{side}_known")), f"{side}_account_id", "left")
    row_rules, reference_rules = transaction_rules()
    row_rules.insert(LENGTH_RULES, not_null_rule("transaction_id"))
    names = ("_rule", "_state"), ("_missing", "_missing_state")
    checks = {name: column for pair, rules in zip(names, (row_rules, reference_rules)) for name, column in zip(pair, first_failure(rules))}
    lines = reliable_checkpoint(lines.withColumns(checks).withColumn("_order", F.struct("delivered_at", "line_id")))

    image = F.struct(*COLUMNS)
    held = rows_with_likely_keys(stored.select(COLUMNS), lines, "transaction_id").groupBy("transaction_id").agg(F.first(image).alias("_stored"))
    able = lines.filter("_rule is null and _missing is null")
    first = able.groupBy("transaction_id").agg(F.min_by(F.struct(image.alias("row"), "_order"), "_order").alias("_first"))
    lines = lines.join(held, "transaction_id", "left").join(first, "transaction_id", "left")

    later = F.col("_stored").isNotNull() | F.coalesce(F.col("_order") > F.col("_first._order"), F.lit(False))
    same = F.coalesce("_stored", "_first.row").eqNullSafe(image)
    breaks = F.col("_rule").isNotNull()
    outcome = F.when(breaks, "rejected").when(later & same, "repeated").when(later | F.col("_missing").isNotNull(), "rejected").otherwise("accepted")
    rejected = F.col("outcome") == "rejected"
    rule = F.when(breaks, F.col("_rule")).when(later, "transaction_id").otherwise(F.col("_missing"))
    state = F.when(breaks, F.col("_state")).when(later, UNIQUE_VIOLATION).otherwise(F.col("_missing_state"))
    judged = lines.withColumn("outcome", outcome).withColumns({"rule": F.when(rejected, rule), "sqlstate": F.when(rejected, state)})
    return judged.select("line_id", "delivered_at", *COLUMNS, "outcome", "rule", "sqlstate")


def merged_summary(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The monthly salary summary of two disjoint sets of transactions from the summaries of each."""
    return stored.unionByName(added).groupBy("month").agg(
        F.sum("salary_count").alias("salary_count"), F.sum("total_salary_kzt").cast("decimal(28,2)").alias("total_salary_kzt")
    )


def run_transaction_delivery_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append accepted lines, quarantine rejected ones and update the salary summary, in one commit.

    With a ``root`` a run goes on from what is published there: lines that have
    an outcome are left out, and the summary is updated from the new rows only.
    """
    t = Tables(spark, tables_dir)
    store = job_tables(spark, "transaction_delivery_load", root or fresh_root(spark))
    lines, transactions = t.transaction_deliveries, t.transactions
    if store.exists("outcomes"):
        lines = lines.join(store.read("outcomes").select("line_id"), "line_id", "left_anti").select(lines.columns)
        transactions, summary = store.read("transactions"), store.read("salary_batch_summary")
    else:
        summary = salary_batch_summary(transactions)
    judged = reliable_checkpoint(judged_lines(lines, transactions, t.accounts))
    accepted = judged.filter("outcome = 'accepted'").select(COLUMNS)
    store.publish(
        tables={"salary_batch_summary": merged_summary(summary, salary_batch_summary(accepted))},
        appends={
            "transactions": accepted,
            "quarantine": judged.filter("outcome = 'rejected'").drop("outcome"),
            "outcomes": judged.select("line_id", "transaction_id", "outcome", "rule", "sqlstate"),
        },
        base={"transactions": [table_path(tables_dir, "transactions")]},
    )
    return store.read("outcomes")
