"""Deleting history that is past its retention date, with everything that only it kept alive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import reliable_checkpoint
from tallyframe.sources.tables import Tables
from tallyframe.sources.versioned import job_tables

DEFAULT_BEFORE = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def history_retention_purge(
    transactions: DataFrame, context: DataFrame, accounts: DataFrame, customers: DataFrame, before: dt.datetime = DEFAULT_BEFORE
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Deletes old transactions, then inactive accounts without any, then customers left without accounts.

    Pending transactions and those without a time stay.  Returns the deleted
    keys and the four remaining tables, in which nothing refers to a deleted row.
    """
    old = F.coalesce((F.col("created_at") < F.lit(before)) & (F.col("status") != "pending"), F.lit(False))
    old_ids = transactions.filter(old).select("transaction_id").distinct()
    kept = transactions.filter(~old)

    used = kept.select(F.explode(F.array("from_account_id", "to_account_id")).alias("account_id")).distinct()
    judged = reliable_checkpoint(
        accounts.select("account_id", "customer_id", "is_active").join(used.withColumn("_used", F.lit(True)), "account_id", "left")
        .select("account_id", "customer_id", (~F.col("is_active") & F.col("_used").isNull()).alias("gone"))
    )
    gone = {
        "transactions": old_ids,
        "transaction_context": context.select("transaction_id").join(old_ids, "transaction_id", "left_semi"),
        "accounts": judged.filter("gone").select("account_id"),
        "bank_customers": customers.select("customer_id").join(judged.groupBy("customer_id").agg(F.bool_and("gone").alias("gone")).filter("gone"), "customer_id", "left_semi"),
    }
    left = {
        "transactions": kept,
        "transaction_context": context.join(old_ids, "transaction_id", "left_anti"),
        "accounts": accounts.join(gone["accounts"], "account_id", "left_anti"),
        "bank_customers": customers.join(gone["bank_customers"], "customer_id", "left_anti"),
    }
    deleted = None
    for name, keys in gone.items():
        rows = keys.select(F.lit(name).alias("table_name"), F.col(keys.columns[0]).alias("row_key"))
        deleted = rows if deleted is None else deleted.unionByName(rows)
    return deleted, left


HISTORY_RETENTION_PURGE_SQL = """
WITH old AS (SELECT DISTINCT transaction_id FROM transactions
             WHERE created_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' AND status <> 'pending'),
kept AS (SELECT * FROM transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM old)),
acc AS (SELECT account_id, customer_id FROM accounts a WHERE NOT is_active
        AND NOT EXISTS (SELECT 1 FROM kept WHERE from_account_id = a.account_id)
        AND NOT EXISTS (SELECT 1 FROM kept WHERE to_account_id = a.account_id))
SELECT 'transactions' AS table_name, transaction_id AS row_key FROM old
UNION ALL SELECT 'transaction_context', transaction_id FROM transaction_context WHERE transaction_id IN (SELECT transaction_id FROM old)
UNION ALL SELECT 'accounts', account_id FROM acc
UNION ALL SELECT 'bank_customers', customer_id FROM bank_customers c
WHERE EXISTS (SELECT 1 FROM acc WHERE acc.customer_id = c.customer_id)
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = c.customer_id AND a.account_id NOT IN (SELECT account_id FROM acc))
"""


def run_history_retention_purge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publishes the four remaining tables and the deleted keys together."""
    t = Tables(spark, tables_dir)
    deleted, left = history_retention_purge(t.transactions, t.transaction_context, t.accounts, t.bank_customers)
    store = job_tables(spark, "history_retention_purge", root)
    store.publish({**left, "deleted_rows": deleted})
    return store.read("deleted_rows")
