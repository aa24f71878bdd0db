"""Reports about customers: investigation list, retention by cohort, addresses for notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.plans.banking import suspicious_activity
from tallyframe.sources.tables import Tables


def suspicious_customer_cases(transactions: DataFrame, accounts: DataFrame, min_reasons: int = 2) -> DataFrame:
    """Customers whose accounts together broke at least ``min_reasons`` of the suspicious-activity rules.

    Flags shrink to one row per account before they meet the accounts table.
    """
    flags = suspicious_activity(transactions).filter("from_account_id is not null")
    # A transaction that follows several others is flagged once for each of them.
    once = flags.select("reason", "from_account_id", "transaction_id", "created_at").distinct()
    reasons = {"big_amounts": "big_amount", "busy_hours": "many_in_hour", "rapid_transactions": "rapid_seq"}
    per_account = once.groupBy(F.col("from_account_id").alias("account_id")).agg(
        *(F.count_if(F.col("reason") == reason).alias(name) for name, reason in reasons.items()), F.max("created_at").alias("last_flag_at")
    )
    cases = per_account.join(accounts.select("account_id", "customer_id"), "account_id").groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in reasons), F.count(F.lit(1)).alias("flagged_accounts"), F.max("last_flag_at").alias("last_flag_at")
    )
    return cases.filter(sum((F.col(name) > 0).cast("int") for name in reasons) >= min_reasons)


SUSPICIOUS_CUSTOMER_CASES_SQL = """
WITH tx AS (SELECT DISTINCT transaction_id, from_account_id, amount_kzt, created_at FROM transactions WHERE from_account_id IS NOT NULL),
flags AS (
  SELECT 'b' AS reason, transaction_id AS what, from_account_id, created_at FROM tx WHERE amount_kzt > 5000000
  UNION ALL
  SELECT 'h', epoch_us(date_trunc('hour', created_at)), from_account_id, date_trunc('hour', created_at)
  FROM tx WHERE created_at IS NOT NULL GROUP BY ALL HAVING count(*) > 10
  UNION ALL
  SELECT 'r', t.transaction_id, t.from_account_id, t.created_at FROM tx t
  WHERE EXISTS (SELECT 1 FROM tx e WHERE e.from_account_id = t.from_account_id AND e.created_at < t.created_at
                AND epoch_us(t.created_at) - epoch_us(e.created_at) < 60000000))
SELECT a.customer_id, count(*) FILTER (reason = 'b') AS big_amounts, count(*) FILTER (reason = 'h') AS busy_hours,
       count(*) FILTER (reason = 'r') AS rapid_transactions, count(DISTINCT a.account_id) AS flagged_accounts,
       CAST(max(f.created_at) AS TIMESTAMPTZ) AS last_flag_at
FROM flags f JOIN accounts a ON a.account_id = f.from_account_id
GROUP BY 1 HAVING count(DISTINCT reason) >= 2
"""


def run_suspicious_customer_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return suspicious_customer_cases(t.transactions, t.accounts)


def customer_retention_cohorts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """By month of their first completed payment: how many customers were active in each month since.

    Copies of a transaction fall into the same account and month, so the first
    aggregate drops them, and a busy account leaves one row per month.
    """
    paid = transactions.filter("status = 'completed' and from_account_id is not null and created_at is not null")
    months = paid.select(F.col("from_account_id").alias("account_id"), F.trunc(F.to_date("created_at"), "month").alias("month")).distinct()
    active = months.join(accounts.select("account_id", "customer_id"), "account_id").select("customer_id", "month").distinct()
    since = active.groupBy("customer_id").agg(F.collect_list("month").alias("months"))  # one entry per calendar month
    counted = since.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "month", size.alias("cohort_size"), "active_customers")


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT a.customer_id, CAST(date_trunc('month', t.created_at) AS DATE) AS month
                FROM transactions t JOIN accounts a ON a.account_id = t.from_account_id
                WHERE t.status = 'completed' AND t.created_at IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, month, cohort_size, count(*) AS active_customers
FROM active JOIN first USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY ALL
"""


def run_customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_retention_cohorts(t.transactions, t.accounts)


def customer_notice_addresses(customers: DataFrame) -> DataFrame:
    """E-mail addresses that only active customers use, with these customers."""
    by_address = customers.filter("email != ''").groupBy(F.lower("email").alias("email"))
    active = F.coalesce(F.col("status") == "active", F.lit(False))
    used = by_address.agg(F.bool_and(active).alias("_all_active"), F.array_sort(F.collect_list(F.when(active, F.col("customer_id")))).alias("customer_ids"))
    return used.filter("_all_active").drop("_all_active")


CUSTOMER_NOTICE_ADDRESSES_SQL = """
SELECT lower(email) AS email, list(customer_id ORDER BY customer_id) AS customer_ids
FROM bank_customers WHERE email <> '' GROUP BY 1 HAVING bool_and(coalesce(status = 'active', false))
"""


def run_customer_notice_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_notice_addresses(Tables(spark, tables_dir).bank_customers)
