"""Ingestion of raw ledger files into clean, laid-out tables.

Files are read with the declared schema (never inferred).  Identical resent
rows are kept once, rule breakers go to a quarantine table with their first
broken rule, and accepted rows are written partitioned by UTC day.  Every
output is published as a whole new version, so a rerun on the same input
publishes the same rows and readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.scalar import one_per_key, utc_date
from tallyframe.operators.constraints import FOREIGN_KEY_VIOLATION, Rule, check_rule, first_failure, length_rule, not_null_rule
from tallyframe.plans.integrity import TRANSACTION_STATUSES, TRANSACTION_TYPES
from tallyframe.session import reliable_checkpoint
from tallyframe.sources.layout import clustered_frame, curve_frame
from tallyframe.sources.schemas import TRANSACTIONS
from tallyframe.sources.tables import Tables
from tallyframe.sources.versioned import job_tables

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]


def ingest_rules() -> list[Rule]:
    """The transactions table's rules, in the order the first failure is reported."""
    rules = [not_null_rule(c) for c in ["transaction_id", "amount", "currency", "type", "status"]]
    rules += [
        check_rule("transactions_amount_check", F.col("amount") >= 0),
        check_rule("transactions_type_check", F.col("type").isin(TRANSACTION_TYPES)),
        check_rule("transactions_status_check", F.col("status").isin(TRANSACTION_STATUSES)),
        length_rule("currency", 3),
        Rule("from_account_id", F.col("from_account_id").isNotNull() & F.col("_from_known").isNull(), FOREIGN_KEY_VIOLATION),
        Rule("to_account_id", F.col("to_account_id").isNotNull() & F.col("_to_known").isNull(), FOREIGN_KEY_VIOLATION),
    ]
    return rules


def ingest_transactions(transactions: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with all twelve columns, quarantined rows with ``rule`` and ``sqlstate``)."""
    tx = one_per_key(transactions, "transaction_id")
    known = accounts.select("account_id").distinct()
    tx = tx.join(
        known.select(F.col("account_id").alias("from_account_id"), F.lit(True).alias("_from_known")),
        "from_account_id",
        "left",
    ).join(
        known.select(F.col("account_id").alias("to_account_id"), F.lit(True).alias("_to_known")),
        "to_account_id",
        "left",
    )
    rule, state = first_failure(ingest_rules())
    # Accepted and rejected rows are written separately from one pass over the input.
    judged = reliable_checkpoint(tx.withColumn("rule", rule).withColumn("sqlstate", state))
    accepted = judged.filter(F.col("rule").isNull()).select(*TRANSACTION_COLUMNS)
    rejected = judged.filter(F.col("rule").isNotNull()).select(*TRANSACTION_COLUMNS, "rule", "sqlstate")
    return accepted, rejected


INGEST_TRANSACTIONS_SQL = """
SELECT DISTINCT t.* FROM transactions t
WHERE t.transaction_id IS NOT NULL AND t.amount IS NOT NULL AND t.currency IS NOT NULL
  AND t.type IS NOT NULL AND t.status IS NOT NULL AND t.amount >= 0
  AND t.type IN ('transfer', 'deposit', 'withdrawal', 'salary')
  AND t.status IN ('pending', 'completed', 'failed', 'reversed')
  AND length(t.currency) <= 3
  AND (t.from_account_id IS NULL OR t.from_account_id IN (SELECT account_id FROM accounts))
  AND (t.to_account_id IS NULL OR t.to_account_id IN (SELECT account_id FROM accounts))
"""


def publish_ingested(
    spark: SparkSession, accepted: DataFrame, rejected: DataFrame, job: str, root: str | None = None
) -> DataFrame:
    """Publish accepted rows partitioned by UTC day (NULL day its own partition) with the quarantine."""
    # Range partitioning by day keeps each day's rows in few tasks (few files)
    # and still splits a day that is too large for one task.
    dated = clustered_frame(accepted.withColumn("created_date", utc_date("created_at")), ["created_date"], ["transaction_id"])
    store = job_tables(spark, job, root)
    store.publish(
        {"transactions": dated, "quarantine": rejected},
        partition_by={"transactions": ["created_date"]},
    )
    return store.read("transactions").select(*TRANSACTION_COLUMNS)


def run_ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    accepted, rejected = ingest_transactions(t.transactions, t.accounts)
    return publish_ingested(spark, accepted, rejected, "ingest_transactions")


def ingest_transfer_requests(requests: DataFrame) -> DataFrame:
    """One row per request id, exactly as received (no trimming or case change)."""
    return one_per_key(requests, "request_id")


INGEST_TRANSFER_REQUESTS_SQL = "SELECT DISTINCT * FROM transfer_requests"


def run_ingest_transfer_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = ingest_transfer_requests(Tables(spark, tables_dir).transfer_requests)
    store = job_tables(spark, "ingest_transfer_requests")
    store.publish({"transfer_requests": requests})
    return store.read("transfer_requests")


def transactions_clustered_layout(transactions: DataFrame) -> DataFrame:
    """Distinct transactions with ``created_date``, arranged for the clustered write."""
    tx = one_per_key(transactions, "transaction_id").withColumn("created_date", utc_date("created_at"))
    return clustered_frame(tx, ["created_date"], ["from_account_id", "created_at"])


TRANSACTIONS_CLUSTERED_LAYOUT_SQL = """
SELECT DISTINCT *, CAST(created_at AS DATE) AS created_date FROM transactions
"""


def write_clustered_transactions(spark: SparkSession, transactions: DataFrame, root: str | None = None) -> DataFrame:
    """Publish the clustered table (day directories, files sorted by account then time)."""
    arranged = transactions_clustered_layout(transactions)
    store = job_tables(spark, "transactions_clustered_layout", root)
    store.publish(
        {"transactions": arranged},
        partition_by={"transactions": ["created_date"]},
        options={"transactions": {"parquet.bloom.filter.enabled#from_account_id": "true"}},
    )
    return store.read("transactions").select(*TRANSACTION_COLUMNS, "created_date")


def run_transactions_clustered_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_clustered_transactions(spark, Tables(spark, tables_dir).transactions)


LOOKUP_COLUMNS = ["from_account_id", "to_account_id", "created_at"]


def write_lookup_transactions(spark: SparkSession, transactions: DataFrame, root: str | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    """Publish distinct transactions so that lookups by sender, payee or time each skip most files."""
    store = job_tables(spark, "transactions_lookup_layout", root)
    arranged = curve_frame(one_per_key(transactions, "transaction_id"), LOOKUP_COLUMNS)
    store.publish({"transactions": arranged}, options={"transactions": {"maxRecordsPerFile": str(rows_per_file)}})
    return store.read("transactions")


TRANSACTIONS_LOOKUP_LAYOUT_SQL = "SELECT DISTINCT * FROM transactions"


def run_transactions_lookup_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_lookup_transactions(spark, Tables(spark, tables_dir).transactions)
