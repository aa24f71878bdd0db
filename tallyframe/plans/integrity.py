"""Integrity jobs: the ledger's declared rules checked in bulk.

The ledger declares CHECK rules, required columns, text lengths, unique
columns, primary keys (every table's first column) and references.  Spark
enforces none of them on Parquet, so these jobs report violations as rows,
validate an incoming batch rule by rule, and refuse or quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.scalar import one_per_key
from tallyframe.session import reliable_checkpoint
from tallyframe.operators.constraints import (
    FOREIGN_KEY_VIOLATION,
    STRING_TOO_LONG,
    UNIQUE_VIOLATION,
    Rule,
    check_rule,
    duplicated_values,
    first_failure,
    key_violations,
    length_rule,
    missing_references,
    not_null_rule,
    row_violations,
)
from tallyframe.sources.schemas import PRIMARY_KEYS
from tallyframe.sources.tables import Tables
from tallyframe.sources.versioned import job_tables

# Declared enumerations of the ledger (compared exactly, case-sensitive).
CURRENCIES = ["KZT", "USD", "EUR", "RUB"]
TRANSACTION_TYPES = ["transfer", "deposit", "withdrawal", "salary"]
TRANSACTION_STATUSES = ["pending", "completed", "failed", "reversed"]
AUDIT_ACTIONS = ["INSERT", "UPDATE", "DELETE", "ERROR"]

# Declared CHECK rules per table.
CHECK_RULES = {
    "accounts": [("accounts_currency_check", lambda: F.col("currency").isin(CURRENCIES))],
    "exchange_rates": [("exchange_rates_rate_check", lambda: F.col("rate") > 0)],
    "transactions": [
        ("transactions_amount_check", lambda: F.col("amount") >= 0),
        ("transactions_type_check", lambda: F.col("type").isin(TRANSACTION_TYPES)),
        ("transactions_status_check", lambda: F.col("status").isin(TRANSACTION_STATUSES)),
    ],
    "audit_log": [("audit_log_action_check", lambda: F.col("action").isin(AUDIT_ACTIONS))],
}

# Declared required columns per table.
REQUIRED_COLUMNS = {
    "bank_customers": ["iin", "full_name", "status"],
    "accounts": ["customer_id", "account_number", "currency", "balance", "is_active"],
    "exchange_rates": ["from_currency", "to_currency", "rate", "valid_from"],
    "transactions": ["amount", "currency", "type", "status"],
    "audit_log": ["table_name", "action"],
}

# Declared text lengths in characters.
LENGTH_LIMITS = {
    "bank_customers": [("iin", 12), ("status", 10)],
    "accounts": [("currency", 3)],
    "exchange_rates": [("from_currency", 3), ("to_currency", 3)],
    "transactions": [("currency", 3), ("type", 20), ("status", 20)],
    "audit_log": [("action", 10)],
}

# Declared unique columns.
UNIQUE_COLUMNS = [("bank_customers", "iin"), ("accounts", "account_number"), ("employees", "email")]

# Declared references: (child table, column, parent table, parent key).
REFERENCES = [
    ("accounts", "customer_id", "bank_customers", "customer_id"),
    ("transactions", "from_account_id", "accounts", "account_id"),
    ("transactions", "to_account_id", "accounts", "account_id"),
    ("employees", "dept_id", "departments", "dept_id"),
    ("projects", "dept_id", "departments", "dept_id"),
    ("departments", "manager_id", "employees", "emp_id"),
    ("employees", "manager_id", "employees", "emp_id"),
    ("assignments", "emp_id", "employees", "emp_id"),
    ("assignments", "project_id", "projects", "project_id"),
]

PRIMARY_KEY_TABLES = [
    "bank_customers",
    "accounts",
    "exchange_rates",
    "transactions",
    "audit_log",
    "transfer_requests",
    "payroll_batches",
    "departments",
    "employees",
    "projects",
    "assignments",
    "grant_statements",
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_rule_violations(t: Tables) -> DataFrame:
    parts = []
    for table, rules in CHECK_RULES.items():
        found = row_violations(t[table], PRIMARY_KEYS[table], [check_rule(n, p()) for n, p in rules])
        parts.append(found.select(F.lit(table).alias("table_name"), "row_key", "rule", "sqlstate"))
    return _union(parts).distinct()


def not_null_violations(t: Tables) -> DataFrame:
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        found = row_violations(t[table], PRIMARY_KEYS[table], [not_null_rule(c) for c in cols], "column_name")
        parts.append(found.select(F.lit(table).alias("table_name"), "row_key", "column_name", "sqlstate"))
    return _union(parts).distinct()


def type_bound_violations(t: Tables) -> DataFrame:
    """Texts longer than declared, with their length: one exploded projection per table."""
    parts = []
    for table, limits in LENGTH_LIMITS.items():
        df = t[table]
        key = PRIMARY_KEYS[table]
        items = F.array(
            *[
                F.when(
                    F.length(c) > n,
                    F.struct(F.lit(c).alias("c"), F.length(c).cast("int").alias("l")),
                )
                for c, n in limits
            ]
        )
        exploded = df.select(F.col(key).alias("row_key"), F.explode(F.filter(items, lambda x: x.isNotNull())).alias("_v"))
        parts.append(
            exploded.select(
                F.lit(table).alias("table_name"),
                "row_key",
                F.col("_v.c").alias("column_name"),
                F.col("_v.l").alias("actual_length"),
                F.lit(STRING_TOO_LONG).alias("sqlstate"),
            )
        )
    return _union(parts).distinct()


def unique_violations(t: Tables) -> DataFrame:
    parts = []
    for table, column in UNIQUE_COLUMNS:
        found = duplicated_values(t[table], PRIMARY_KEYS[table], column)
        parts.append(
            found.select(
                F.lit(table).alias("table_name"),
                "row_key",
                F.lit(column).alias("column_name"),
                F.col("value").cast("string").alias("value"),
                "occurrences",
                F.lit(UNIQUE_VIOLATION).alias("sqlstate"),
            )
        )
    return _union(parts)


def primary_key_violations(t: Tables) -> DataFrame:
    parts = []
    for table in PRIMARY_KEY_TABLES:
        found = key_violations(t[table], PRIMARY_KEYS[table])
        parts.append(found.select(F.lit(table).alias("table_name"), "key_value", "row_count", "sqlstate"))
    return _union(parts)


def foreign_key_violations(t: Tables) -> DataFrame:
    parts = []
    for child, column, parent, parent_key in REFERENCES:
        found = missing_references(t[child], PRIMARY_KEYS[child], column, t[parent], parent_key)
        parts.append(
            found.select(
                F.lit(child).alias("child_table"),
                "row_key",
                F.lit(column).alias("column_name"),
                "missing_value",
                F.lit(FOREIGN_KEY_VIOLATION).alias("sqlstate"),
            )
        )
    return _union(parts).distinct()


def run_check_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_rule_violations(Tables(spark, tables_dir))


def run_not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return not_null_violations(Tables(spark, tables_dir))


def run_type_bound_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_bound_violations(Tables(spark, tables_dir))


def run_unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_violations(Tables(spark, tables_dir))


def run_primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primary_key_violations(Tables(spark, tables_dir))


def run_foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return foreign_key_violations(Tables(spark, tables_dir))


CHECK_RULE_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS table_name, account_id AS row_key, 'accounts_currency_check' AS rule, '23514' AS sqlstate
  FROM accounts WHERE NOT (currency IN ('KZT', 'USD', 'EUR', 'RUB'))
  UNION ALL SELECT 'exchange_rates', rate_id, 'exchange_rates_rate_check', '23514' FROM exchange_rates WHERE NOT (rate > 0)
  UNION ALL SELECT 'transactions', transaction_id, 'transactions_amount_check', '23514' FROM transactions WHERE NOT (amount >= 0)
  UNION ALL SELECT 'transactions', transaction_id, 'transactions_type_check', '23514' FROM transactions
    WHERE NOT (type IN ('transfer', 'deposit', 'withdrawal', 'salary'))
  UNION ALL SELECT 'transactions', transaction_id, 'transactions_status_check', '23514' FROM transactions
    WHERE NOT (status IN ('pending', 'completed', 'failed', 'reversed'))
  UNION ALL SELECT 'audit_log', log_id, 'audit_log_action_check', '23514' FROM audit_log
    WHERE NOT (action IN ('INSERT', 'UPDATE', 'DELETE', 'ERROR')))
"""

NOT_NULL_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'bank_customers' AS table_name, customer_id AS row_key, c AS column_name, '23502' AS sqlstate FROM (
    SELECT customer_id, unnest([CASE WHEN iin IS NULL THEN 'iin' END, CASE WHEN full_name IS NULL THEN 'full_name' END,
                                CASE WHEN status IS NULL THEN 'status' END]) AS c FROM bank_customers) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'accounts', account_id, c, '23502' FROM (
    SELECT account_id, unnest([CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN account_number IS NULL THEN 'account_number' END, CASE WHEN currency IS NULL THEN 'currency' END,
      CASE WHEN balance IS NULL THEN 'balance' END, CASE WHEN is_active IS NULL THEN 'is_active' END]) AS c
    FROM accounts) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'exchange_rates', rate_id, c, '23502' FROM (
    SELECT rate_id, unnest([CASE WHEN from_currency IS NULL THEN 'from_currency' END,
      CASE WHEN to_currency IS NULL THEN 'to_currency' END, CASE WHEN rate IS NULL THEN 'rate' END,
      CASE WHEN valid_from IS NULL THEN 'valid_from' END]) AS c FROM exchange_rates) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'transactions', transaction_id, c, '23502' FROM (
    SELECT transaction_id, unnest([CASE WHEN amount IS NULL THEN 'amount' END,
      CASE WHEN currency IS NULL THEN 'currency' END, CASE WHEN type IS NULL THEN 'type' END,
      CASE WHEN status IS NULL THEN 'status' END]) AS c FROM transactions) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'audit_log', log_id, c, '23502' FROM (
    SELECT log_id, unnest([CASE WHEN table_name IS NULL THEN 'table_name' END,
      CASE WHEN action IS NULL THEN 'action' END]) AS c FROM audit_log) WHERE c IS NOT NULL)
"""

TYPE_BOUND_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'bank_customers' AS table_name, customer_id AS row_key, 'iin' AS column_name,
         CAST(length(iin) AS INTEGER) AS actual_length, '22001' AS sqlstate FROM bank_customers WHERE length(iin) > 12
  UNION ALL SELECT 'bank_customers', customer_id, 'status', CAST(length(status) AS INTEGER), '22001'
    FROM bank_customers WHERE length(status) > 10
  UNION ALL SELECT 'accounts', account_id, 'currency', CAST(length(currency) AS INTEGER), '22001'
    FROM accounts WHERE length(currency) > 3
  UNION ALL SELECT 'exchange_rates', rate_id, 'from_currency', CAST(length(from_currency) AS INTEGER), '22001'
    FROM exchange_rates WHERE length(from_currency) > 3
  UNION ALL SELECT 'exchange_rates', rate_id, 'to_currency', CAST(length(to_currency) AS INTEGER), '22001'
    FROM exchange_rates WHERE length(to_currency) > 3
  UNION ALL SELECT 'transactions', transaction_id, 'currency', CAST(length(currency) AS INTEGER), '22001'
    FROM transactions WHERE length(currency) > 3
  UNION ALL SELECT 'transactions', transaction_id, 'type', CAST(length(type) AS INTEGER), '22001'
    FROM transactions WHERE length(type) > 20
  UNION ALL SELECT 'transactions', transaction_id, 'status', CAST(length(status) AS INTEGER), '22001'
    FROM transactions WHERE length(status) > 20
  UNION ALL SELECT 'audit_log', log_id, 'action', CAST(length(action) AS INTEGER), '22001'
    FROM audit_log WHERE length(action) > 10)
"""

UNIQUE_VIOLATIONS_SQL = """
WITH v AS (
  SELECT 'bank_customers' AS table_name, customer_id AS row_key, 'iin' AS column_name, iin AS value FROM bank_customers
  UNION ALL SELECT 'accounts', account_id, 'account_number', account_number FROM accounts
  UNION ALL SELECT 'employees', emp_id, 'email', email FROM employees),
c AS (SELECT table_name, value, count(*) AS occurrences FROM v WHERE value IS NOT NULL GROUP BY 1, 2
      HAVING count(*) > 1)
SELECT v.table_name, v.row_key, v.column_name, v.value, c.occurrences, '23505' AS sqlstate
FROM v JOIN c ON v.table_name = c.table_name AND v.value = c.value
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
WITH k AS (
  SELECT 'bank_customers' AS table_name, customer_id AS key_value FROM bank_customers
  UNION ALL SELECT 'accounts', account_id FROM accounts
  UNION ALL SELECT 'exchange_rates', rate_id FROM exchange_rates
  UNION ALL SELECT 'transactions', transaction_id FROM transactions
  UNION ALL SELECT 'audit_log', log_id FROM audit_log
  UNION ALL SELECT 'transfer_requests', request_id FROM transfer_requests
  UNION ALL SELECT 'payroll_batches', batch_id FROM payroll_batches
  UNION ALL SELECT 'departments', dept_id FROM departments
  UNION ALL SELECT 'employees', emp_id FROM employees
  UNION ALL SELECT 'projects', project_id FROM projects
  UNION ALL SELECT 'assignments', assignment_id FROM assignments
  UNION ALL SELECT 'grant_statements', stmt_id FROM grant_statements)
SELECT table_name, key_value, count(*) AS row_count,
       CASE WHEN key_value IS NULL THEN '23502' ELSE '23505' END AS sqlstate
FROM k GROUP BY 1, 2 HAVING key_value IS NULL OR count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'accounts' AS child_table, account_id AS row_key, 'customer_id' AS column_name, customer_id AS missing_value,
         '23503' AS sqlstate FROM accounts
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'transactions', transaction_id, 'from_account_id', from_account_id, '23503' FROM transactions
  WHERE from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
  UNION ALL SELECT 'transactions', transaction_id, 'to_account_id', to_account_id, '23503' FROM transactions
  WHERE to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
  UNION ALL SELECT 'employees', emp_id, 'dept_id', dept_id, '23503' FROM employees
  WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)
  UNION ALL SELECT 'projects', project_id, 'dept_id', dept_id, '23503' FROM projects
  WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)
  UNION ALL SELECT 'departments', dept_id, 'manager_id', manager_id, '23503' FROM departments
  WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL)
  UNION ALL SELECT 'employees', emp_id, 'manager_id', manager_id, '23503' FROM employees
  WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL)
  UNION ALL SELECT 'assignments', assignment_id, 'emp_id', emp_id, '23503' FROM assignments
  WHERE emp_id IS NOT NULL AND emp_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL)
  UNION ALL SELECT 'assignments', assignment_id, 'project_id', project_id, '23503' FROM assignments
  WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM projects WHERE project_id IS NOT NULL))
"""


# ---------------------------------------------------------------------------
# Deletes guarded by references


def _referenced_accounts(transactions: DataFrame) -> DataFrame:
    """(account_id, referencing_transactions): distinct transactions per referenced account."""
    tx = one_per_key(transactions.select("transaction_id", "from_account_id", "to_account_id"), "transaction_id")
    return (
        tx.select("transaction_id", F.explode(F.array_distinct(F.array("from_account_id", "to_account_id"))).alias("account_id"))
        .filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("referencing_transactions"))
    )


def inactive_account_purge_check(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Inactive accounts that a purge would delete or that references block."""
    candidates = accounts.filter(~F.col("is_active")).select("account_id")
    refs = _referenced_accounts(transactions)
    joined = candidates.join(refs, "account_id", "left").select(
        "account_id", F.coalesce("referencing_transactions", F.lit(0)).cast("long").alias("referencing_transactions")
    )
    blocked = F.col("referencing_transactions") > 0
    return joined.select(
        "account_id",
        "referencing_transactions",
        F.when(blocked, "restricted").otherwise("deletable").alias("outcome"),
        F.when(blocked, F.lit(FOREIGN_KEY_VIOLATION)).alias("sqlstate"),
    )


INACTIVE_ACCOUNT_PURGE_CHECK_SQL = """
WITH tx AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id FROM transactions),
refs AS (SELECT a.account_id, count(DISTINCT tx.transaction_id) AS n FROM accounts a JOIN tx
         ON tx.from_account_id = a.account_id OR tx.to_account_id = a.account_id
         WHERE NOT a.is_active GROUP BY 1)
SELECT a.account_id, coalesce(refs.n, 0) AS referencing_transactions,
       CASE WHEN coalesce(refs.n, 0) > 0 THEN 'restricted' ELSE 'deletable' END AS outcome,
       CASE WHEN coalesce(refs.n, 0) > 0 THEN '23503' END AS sqlstate
FROM accounts a LEFT JOIN refs ON a.account_id = refs.account_id WHERE NOT a.is_active
"""


def run_inactive_account_purge_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inactive_account_purge_check(t.accounts, t.transactions)


def customer_delete_cascade(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, status: str = "blocked"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete customers of a status with their accounts unless a transaction blocks it.

    Returns (outcome per customer, remaining customers, remaining accounts).
    """
    doomed = customers.filter(F.col("status") == status).select("customer_id")
    refs = _referenced_accounts(transactions).select("account_id", F.lit(True).alias("_ref"))
    per_customer = (
        accounts.join(doomed, "customer_id", "left_semi")
        .join(refs, "account_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.bool_or(F.coalesce("_ref", F.lit(False))).alias("_blocked"))
    )
    outcome = doomed.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.when(F.coalesce("_blocked", F.lit(False)), "restricted").otherwise("deleted").alias("outcome"),
        F.when(F.coalesce("_blocked", F.lit(False)), F.lit(0)).otherwise(F.coalesce("_n", F.lit(0))).cast("long").alias(
            "accounts_deleted"
        ),
    )
    outcome = reliable_checkpoint(outcome)  # read by all three results
    gone = outcome.filter(F.col("outcome") == "deleted").select("customer_id")
    remaining_customers = customers.join(gone, "customer_id", "left_anti")
    remaining_accounts = accounts.join(gone, "customer_id", "left_anti")
    return outcome, remaining_customers, remaining_accounts


CUSTOMER_DELETE_CASCADE_SQL = """
WITH tx AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id FROM transactions),
refd AS (SELECT from_account_id AS account_id FROM tx WHERE from_account_id IS NOT NULL
         UNION SELECT to_account_id FROM tx WHERE to_account_id IS NOT NULL),
per AS (SELECT a.customer_id, count(*) AS n, bool_or(r.account_id IS NOT NULL) AS blocked
        FROM accounts a LEFT JOIN refd r ON a.account_id = r.account_id GROUP BY 1)
SELECT c.customer_id, CASE WHEN coalesce(per.blocked, false) THEN 'restricted' ELSE 'deleted' END AS outcome,
       CASE WHEN coalesce(per.blocked, false) THEN 0 ELSE coalesce(per.n, 0) END AS accounts_deleted
FROM bank_customers c LEFT JOIN per ON c.customer_id = per.customer_id WHERE c.status = 'blocked'
"""


def run_customer_delete_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the customers and accounts without the deleted rows, together."""
    t = Tables(spark, tables_dir)
    outcome, customers, accounts = customer_delete_cascade(t.bank_customers, t.accounts, t.transactions)
    store = job_tables(spark, "customer_delete_cascade")
    store.publish({"bank_customers": customers, "accounts": accounts, "outcome": outcome})
    return store.read("outcome")


# ---------------------------------------------------------------------------
# Incoming batch validation


def transaction_rules() -> tuple[list[Rule], list[Rule]]:
    """Rules of the transactions table in enforcement order, split at the reference checks.

    Order: length bounds, NOT NULL, CHECK rules by name, uniqueness (never
    broken by a judged copy: the batch enters an empty table), references.
    The reference rules read the ``_from_known`` and ``_to_known`` columns
    that ``validate_transactions`` joins in.
    """
    row_rules = [length_rule("currency", 3), length_rule("type", 20), length_rule("status", 20)]
    row_rules += [not_null_rule(c) for c in ["amount", "currency", "type", "status"]]
    checks = {n: p for n, p in CHECK_RULES["transactions"]}
    row_rules += [check_rule(n, checks[n]()) for n in sorted(checks)]
    ref_rules = [
        Rule("from_account_id", F.col("from_account_id").isNotNull() & F.col("_from_known").isNull(), FOREIGN_KEY_VIOLATION),
        Rule("to_account_id", F.col("to_account_id").isNotNull() & F.col("_to_known").isNull(), FOREIGN_KEY_VIOLATION),
    ]
    return row_rules, ref_rules


def validate_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every distinct transaction with its first failing rule (or none) and extra copies."""
    # Copies of an id are identical rows, so the aggregate that drops them
    # also counts them: one shuffle, no join back.
    tx = transactions.groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("_copies"))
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
    row_rules, ref_rules = transaction_rules()
    rule, state = first_failure(row_rules + ref_rules)
    return tx.withColumn("rule", rule).withColumn("sqlstate", state).withColumn(
        "extra_copies", (F.col("_copies") - 1).cast("long")
    ).drop("_from_known", "_to_known", "_copies")


def incoming_transactions_validation(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    judged = validate_transactions(transactions, accounts)
    return judged.select(
        "transaction_id",
        F.when(F.col("rule").isNull(), "accepted").otherwise("rejected").alias("status"),
        "rule",
        "sqlstate",
        "extra_copies",
    )


INCOMING_TRANSACTIONS_VALIDATION_SQL = """
WITH c AS (SELECT transaction_id, count(*) - 1 AS extra_copies FROM transactions GROUP BY 1),
tx AS (SELECT DISTINCT * FROM transactions),
j AS (
  SELECT tx.*, c.extra_copies,
    CASE WHEN length(currency) > 3 THEN 'currency' WHEN length(type) > 20 THEN 'type'
         WHEN length(status) > 20 THEN 'status'
         WHEN amount IS NULL THEN 'amount' WHEN currency IS NULL THEN 'currency'
         WHEN type IS NULL THEN 'type' WHEN status IS NULL THEN 'status'
         WHEN NOT (amount >= 0) THEN 'transactions_amount_check'
         WHEN NOT (status IN ('pending', 'completed', 'failed', 'reversed')) THEN 'transactions_status_check'
         WHEN NOT (type IN ('transfer', 'deposit', 'withdrawal', 'salary')) THEN 'transactions_type_check'
         WHEN from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT account_id FROM accounts)
           THEN 'from_account_id'
         WHEN to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT account_id FROM accounts)
           THEN 'to_account_id'
    END AS rule
  FROM tx JOIN c ON tx.transaction_id = c.transaction_id)
SELECT transaction_id, CASE WHEN rule IS NULL THEN 'accepted' ELSE 'rejected' END AS status, rule,
  CASE WHEN rule IN ('currency', 'type', 'status') AND (length(currency) > 3 OR length(type) > 20 OR length(status) > 20)
       THEN '22001'
       WHEN rule IN ('amount', 'currency', 'type', 'status') THEN '23502'
       WHEN rule LIKE 'transactions_%' THEN '23514'
       WHEN rule IS NOT NULL THEN '23503' END AS sqlstate,
  extra_copies
FROM j
"""


def validate_batch(
    spark: SparkSession,
    transactions: DataFrame,
    accounts: DataFrame,
    mode: str = "quarantine",
    root: str | None = None,
) -> DataFrame:
    """Apply all rules to an incoming batch.

    ``strict`` raises before anything is written when a row is rejected;
    ``quarantine`` publishes the accepted rows and, together with them, the
    rejected rows with their rule.  Returns the verdict per transaction.
    """
    judged = validate_transactions(transactions, accounts)
    checkpointed = reliable_checkpoint(judged)
    if mode == "strict":
        bad = checkpointed.filter(F.col("rule").isNotNull()).select("transaction_id", "rule", "sqlstate").first()
        if bad is not None:
            raise ValueError(
                f"batch rejected: transaction {bad['transaction_id']} breaks {bad['rule']} ({bad['sqlstate']})"
            )
    accepted = checkpointed.filter(F.col("rule").isNull()).drop("rule", "sqlstate", "extra_copies")
    rejected = checkpointed.filter(F.col("rule").isNotNull()).drop("extra_copies")
    job_tables(spark, "incoming_transactions", root).publish({"transactions": accepted, "quarantine": rejected})
    return checkpointed.select(
        "transaction_id",
        F.when(F.col("rule").isNull(), "accepted").otherwise("rejected").alias("status"),
        "rule",
        "sqlstate",
        "extra_copies",
    )


def run_incoming_transactions_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return validate_batch(spark, t.transactions, t.accounts, "quarantine")

