"""Banking reports over transactions, accounts, customers and rates.

Transactions may arrive more than once as identical copies, so every job
keeps one row per ``transaction_id`` -- after its filters, which commute with
dropping identical copies and shrink the shuffle.  Aggregates run after that
dedupe, with Spark's map-side partial aggregation; account-level results are
pre-aggregated before they are joined to customers so that a busy account
(one sender holds about a tenth of all rows) is collapsed before any shuffle
on the customer key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.scalar import money, one_per_key, round_half_up, utc_date, utc_hour
from tallyframe.operators.asof import RateTimeline
from tallyframe.operators.ordering import SortKey, global_rank
from tallyframe.sources.tables import Tables
from tallyframe.sources.versioned import job_tables, require_unique

DEFAULT_DAY = dt.date(2024, 6, 11)
DEFAULT_AS_OF = dt.datetime(2024, 6, 11, 18, 0, 0)
LARGE_AMOUNT_KZT = 5_000_000
BURST_MAX_COUNT = 10
RAPID_GAP_SECONDS = 60


def _day_range(day: dt.date):
    start = dt.datetime(day.year, day.month, day.day)
    return F.lit(start).cast("timestamp"), F.lit(start + dt.timedelta(days=1)).cast("timestamp")


def completed_on_day(transactions: DataFrame, day: dt.date) -> DataFrame:
    """Distinct completed transactions created on a UTC day.

    The day is a timestamp range, so the filter reaches the Parquet scan.
    """
    lo, hi = _day_range(day)
    return one_per_key(
        transactions.filter(
            (F.col("status") == "completed") & (F.col("created_at") >= lo) & (F.col("created_at") < hi)
        ).select("transaction_id", "from_account_id", "to_account_id", "amount_kzt"),
        "transaction_id",
    )


# ---------------------------------------------------------------------------
# Daily transaction report


def daily_transaction_report(transactions: DataFrame) -> DataFrame:
    """Completed count, KZT volume and average per (UTC day, type).

    Rows are ordered by day (NULL last) and type; the running total and the
    previous row's volume follow that order.  The window runs over one row
    per (day, type), a table bounded by the calendar, not by the volume.
    """
    tx = one_per_key(
        transactions.filter(F.col("status") == "completed").select(
            "transaction_id", "created_at", "type", "amount_kzt"
        ),
        "transaction_id",
    )
    daily = tx.groupBy(utc_date("created_at").alias("tx_date"), "type").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount_kzt").cast("decimal(28,2)").alias("total_volume_kzt"),
        F.avg(F.col("amount_kzt").cast("double")).alias("avg_amount_kzt"),
    )
    order = Window.orderBy(F.col("tx_date").asc_nulls_last(), F.col("type").asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("total_volume_kzt").over(order)
    return daily.select(
        "tx_date",
        "type",
        "tx_count",
        "total_volume_kzt",
        "avg_amount_kzt",
        F.sum("total_volume_kzt").over(running).cast("decimal(38,2)").alias("running_total_kzt"),
        prev.alias("prev_day_total_kzt"),
        F.when(
            prev.isNull() | (prev == 0),
            F.lit(None).cast("double"),
        )
        .otherwise(
            (F.col("total_volume_kzt").cast("double") - prev.cast("double")) / prev.cast("double") * 100.0
        )
        .alias("day_over_day_pct"),
    )


DAILY_TRANSACTION_REPORT_SQL = """
WITH tx AS (SELECT DISTINCT * FROM transactions WHERE status = 'completed'),
daily AS (
  SELECT CAST(created_at AS DATE) AS tx_date, type, count(*) AS tx_count,
         CAST(sum(amount_kzt) AS DECIMAL(28,2)) AS total_volume_kzt,
         avg(CAST(amount_kzt AS DOUBLE)) AS avg_amount_kzt
  FROM tx GROUP BY 1, 2)
SELECT tx_date, type, tx_count, total_volume_kzt, avg_amount_kzt,
  CAST(sum(total_volume_kzt) OVER (ORDER BY tx_date ASC NULLS LAST, type
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total_kzt,
  lag(total_volume_kzt) OVER (ORDER BY tx_date ASC NULLS LAST, type) AS prev_day_total_kzt,
  CASE WHEN lag(total_volume_kzt) OVER (ORDER BY tx_date ASC NULLS LAST, type) IS NULL
         OR lag(total_volume_kzt) OVER (ORDER BY tx_date ASC NULLS LAST, type) = 0 THEN NULL
       ELSE (CAST(total_volume_kzt AS DOUBLE)
             - CAST(lag(total_volume_kzt) OVER (ORDER BY tx_date ASC NULLS LAST, type) AS DOUBLE))
            / CAST(lag(total_volume_kzt) OVER (ORDER BY tx_date ASC NULLS LAST, type) AS DOUBLE) * 100
  END AS day_over_day_pct
FROM daily
"""


def run_daily_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_transaction_report(Tables(spark, tables_dir).transactions)


# ---------------------------------------------------------------------------
# Suspicious activity flags

_FLAG_COLUMNS = [
    "transaction_id",
    "from_account_id",
    "to_account_id",
    "amount",
    "currency",
    "amount_kzt",
    "type",
    "status",
    "created_at",
]


def flag_large_amount(transactions: DataFrame, threshold=LARGE_AMOUNT_KZT) -> DataFrame:
    """Transactions with KZT amount strictly above the threshold, any status."""
    limit = F.lit(threshold).cast("decimal(20,2)")
    return one_per_key(
        transactions.filter(F.col("amount_kzt") > limit).select(*_FLAG_COLUMNS), "transaction_id"
    )


FLAG_LARGE_AMOUNT_SQL = """
SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount, currency, amount_kzt,
       type, status, created_at
FROM transactions WHERE amount_kzt > 5000000.00
"""


def run_flag_large_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_large_amount(Tables(spark, tables_dir).transactions)


def hourly_send_counts(transactions: DataFrame) -> DataFrame:
    """Distinct transactions per (sending account, UTC clock hour)."""
    tx = one_per_key(
        transactions.filter(F.col("from_account_id").isNotNull() & F.col("created_at").isNotNull()).select(
            "transaction_id", "from_account_id", "created_at"
        ),
        "transaction_id",
    )
    return tx.groupBy("from_account_id", utc_hour("created_at").alias("hour_slot")).agg(
        F.count(F.lit(1)).alias("tx_count")
    )


def flag_hourly_burst(transactions: DataFrame, max_count: int = BURST_MAX_COUNT) -> DataFrame:
    """Sending accounts with more than ``max_count`` transactions in one UTC hour."""
    return hourly_send_counts(transactions).filter(F.col("tx_count") > max_count)


FLAG_HOURLY_BURST_SQL = """
WITH tx AS (SELECT DISTINCT transaction_id, from_account_id, created_at FROM transactions
            WHERE from_account_id IS NOT NULL AND created_at IS NOT NULL)
SELECT from_account_id, CAST(date_trunc('hour', created_at) AS TIMESTAMPTZ) AS hour_slot,
       count(*) AS tx_count
FROM tx GROUP BY 1, 2 HAVING count(*) > 10
"""


def run_flag_hourly_burst(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_hourly_burst(Tables(spark, tables_dir).transactions)


def rapid_pairs(transactions: DataFrame, gap_seconds: int = RAPID_GAP_SECONDS) -> DataFrame:
    """Ordered pairs (t1, t2) from one account with ``0 < t1 - t2 < gap``.

    An interval self-join made an equi-join: time is cut into buckets one gap
    wide, and t2 is offered to its own bucket and the next one, the only two
    buckets in which a later t1 can lie within the gap.  A busy account is
    spread over as many buckets as it has active minutes.
    """
    gap = int(gap_seconds * 1_000_000)
    tx = one_per_key(
        transactions.filter(F.col("from_account_id").isNotNull() & F.col("created_at").isNotNull()).select(_SUSPICIOUS_COLUMNS),
        "transaction_id",
    ).withColumn("_m", F.unix_micros("created_at"))
    tx = tx.withColumn("_b", F.floor(F.col("_m") / F.lit(gap)))
    later = tx.alias("t1")
    earlier = tx.select(
        "*", F.explode(F.array(F.col("_b"), F.col("_b") + 1)).alias("_b2")
    ).alias("t2")
    return later.join(
        earlier,
        (F.col("t1.from_account_id") == F.col("t2.from_account_id"))
        & (F.col("t1._b") == F.col("t2._b2"))
        & (F.col("t1._m") > F.col("t2._m"))
        & (F.col("t1._m") - F.col("t2._m") < F.lit(gap)),
        "inner",
    )


def flag_rapid_sequence(transactions: DataFrame, gap_seconds: int = RAPID_GAP_SECONDS) -> DataFrame:
    return rapid_pairs(transactions, gap_seconds).select(
        F.col("t1.transaction_id").alias("transaction_id"),
        F.col("t2.transaction_id").alias("previous_transaction_id"),
        F.col("t1.from_account_id").alias("from_account_id"),
        F.col("t1.created_at").alias("created_at"),
        F.col("t2.created_at").alias("previous_created_at"),
        (F.col("t1._m") - F.col("t2._m")).alias("gap_micros"),
    )


FLAG_RAPID_SEQUENCE_SQL = """
WITH tx AS (SELECT DISTINCT transaction_id, from_account_id, created_at FROM transactions
            WHERE from_account_id IS NOT NULL AND created_at IS NOT NULL)
SELECT t1.transaction_id, t2.transaction_id AS previous_transaction_id, t1.from_account_id,
       t1.created_at, t2.created_at AS previous_created_at,
       epoch_us(t1.created_at) - epoch_us(t2.created_at) AS gap_micros
FROM tx t1 JOIN tx t2 ON t1.from_account_id = t2.from_account_id
 AND t1.created_at > t2.created_at
 AND epoch_us(t1.created_at) - epoch_us(t2.created_at) < 60000000
"""


def run_flag_rapid_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_rapid_sequence(Tables(spark, tables_dir).transactions)


_SUSPICIOUS_COLUMNS = [
    "transaction_id",
    "from_account_id",
    "to_account_id",
    "amount",
    "currency",
    "amount_kzt",
    "created_at",
]


def suspicious_activity(transactions: DataFrame) -> DataFrame:
    """Bag of big amounts, hourly bursts and rapid sequences, labelled by reason.

    Burst rows carry only the account and the hour's start; a rapid-sequence
    transaction repeats once per earlier neighbour within the minute.
    """
    big = flag_large_amount(transactions).select(F.lit("big_amount").alias("reason"), *_SUSPICIOUS_COLUMNS)
    burst = flag_hourly_burst(transactions).select(
        F.lit("many_in_hour").alias("reason"),
        F.lit(None).cast("long").alias("transaction_id"),
        "from_account_id",
        F.lit(None).cast("long").alias("to_account_id"),
        F.lit(None).cast("decimal(18,2)").alias("amount"),
        F.lit(None).cast("string").alias("currency"),
        F.lit(None).cast("decimal(18,2)").alias("amount_kzt"),
        F.col("hour_slot").alias("created_at"),
    )
    rapid = rapid_pairs(transactions).select(
        F.lit("rapid_seq").alias("reason"), *[F.col(f"t1.{c}").alias(c) for c in _SUSPICIOUS_COLUMNS]
    )
    return big.unionByName(burst).unionByName(rapid)


SUSPICIOUS_ACTIVITY_SQL = """
WITH tx AS (SELECT DISTINCT * FROM transactions)
SELECT 'big_amount' AS reason, transaction_id, from_account_id, to_account_id, amount, currency,
       amount_kzt, created_at
FROM tx WHERE coalesce(amount_kzt, 0) > 5000000
UNION ALL
SELECT 'many_in_hour', NULL, from_account_id, NULL, NULL, NULL, NULL,
       CAST(date_trunc('hour', created_at) AS TIMESTAMPTZ)
FROM tx WHERE from_account_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY from_account_id, date_trunc('hour', created_at) HAVING count(*) > 10
UNION ALL
SELECT 'rapid_seq', t1.transaction_id, t1.from_account_id, t1.to_account_id, t1.amount, t1.currency,
       t1.amount_kzt, t1.created_at
FROM tx t1 JOIN tx t2 ON t1.from_account_id = t2.from_account_id
 AND t1.created_at > t2.created_at
 AND epoch_us(t1.created_at) - epoch_us(t2.created_at) < 60000000
"""


def run_suspicious_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suspicious_activity(Tables(spark, tables_dir).transactions)


# ---------------------------------------------------------------------------
# Turnover, outflow and limits


def account_daily_turnover(accounts: DataFrame, transactions: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Completed KZT volume in and out per account on a day; self-transfers once."""
    tx = completed_on_day(transactions, day)
    legs = tx.select(
        F.explode(F.array_distinct(F.array("from_account_id", "to_account_id"))).alias("account_id"),
        "amount_kzt",
    ).filter(F.col("account_id").isNotNull())
    per_account = legs.groupBy("account_id").agg(F.sum("amount_kzt").alias("_t"))
    return accounts.select("account_id").join(per_account, "account_id", "left").select(
        "account_id", F.coalesce(F.col("_t"), F.lit(0)).cast("decimal(28,2)").alias("turnover_kzt")
    )


ACCOUNT_DAILY_TURNOVER_SQL = """
WITH tx AS (SELECT DISTINCT * FROM transactions
            WHERE status = 'completed' AND CAST(created_at AS DATE) = DATE '2024-06-11'),
legs AS (
  SELECT from_account_id AS account_id, amount_kzt FROM tx WHERE from_account_id IS NOT NULL
  UNION ALL
  SELECT to_account_id, amount_kzt FROM tx
  WHERE to_account_id IS NOT NULL AND to_account_id IS DISTINCT FROM from_account_id)
SELECT a.account_id, CAST(coalesce(sum(l.amount_kzt), 0) AS DECIMAL(28,2)) AS turnover_kzt
FROM accounts a LEFT JOIN legs l ON a.account_id = l.account_id GROUP BY a.account_id
"""


def run_account_daily_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return account_daily_turnover(t.accounts, t.transactions)


def outflow_per_account_day(transactions: DataFrame) -> DataFrame:
    """Completed outgoing KZT per (sending account, UTC day), pre-aggregated."""
    tx = one_per_key(
        transactions.filter(
            (F.col("status") == "completed")
            & F.col("from_account_id").isNotNull()
            & F.col("created_at").isNotNull()
        ).select("transaction_id", "from_account_id", "created_at", "amount_kzt"),
        "transaction_id",
    )
    return tx.groupBy("from_account_id", utc_date("created_at").alias("day")).agg(
        F.sum("amount_kzt").alias("outflow")
    )


def customer_daily_outflow(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, day: dt.date = DEFAULT_DAY
) -> DataFrame:
    """Completed outgoing KZT per customer on a day, over all their accounts."""
    tx = completed_on_day(transactions, day).filter(F.col("from_account_id").isNotNull())
    per_account = tx.groupBy("from_account_id").agg(F.sum("amount_kzt").alias("_o"))
    per_customer = (
        per_account.join(
            accounts.select(F.col("account_id").alias("from_account_id"), "customer_id"), "from_account_id"
        )
        .groupBy("customer_id")
        .agg(F.sum("_o").alias("_o"))
    )
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("_o"), F.lit(0)).cast("decimal(28,2)").alias("outflow_kzt")
    )


CUSTOMER_DAILY_OUTFLOW_SQL = """
WITH tx AS (SELECT DISTINCT * FROM transactions
            WHERE status = 'completed' AND CAST(created_at AS DATE) = DATE '2024-06-11'),
per AS (SELECT a.customer_id, sum(tx.amount_kzt) AS o FROM tx JOIN accounts a
        ON tx.from_account_id = a.account_id GROUP BY a.customer_id)
SELECT c.customer_id, CAST(coalesce(per.o, 0) AS DECIMAL(28,2)) AS outflow_kzt
FROM bank_customers c LEFT JOIN per ON c.customer_id = per.customer_id
"""


def run_customer_daily_outflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_daily_outflow(t.bank_customers, t.accounts, t.transactions)


def daily_limit_breaches(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customer days whose completed outgoing KZT exceeds the daily limit."""
    per_account_day = outflow_per_account_day(transactions)
    per_customer_day = (
        per_account_day.join(
            accounts.select(F.col("account_id").alias("from_account_id"), "customer_id"), "from_account_id"
        )
        .groupBy("customer_id", "day")
        .agg(F.sum("outflow").cast("decimal(28,2)").alias("outflow_kzt"))
    )
    limits = customers.filter(F.col("daily_limit_kzt").isNotNull()).select("customer_id", "daily_limit_kzt")
    return per_customer_day.join(limits, "customer_id").filter(
        F.col("outflow_kzt") > F.col("daily_limit_kzt")
    ).select("customer_id", "day", "outflow_kzt", "daily_limit_kzt")


DAILY_LIMIT_BREACHES_SQL = """
WITH tx AS (SELECT DISTINCT * FROM transactions
            WHERE status = 'completed' AND created_at IS NOT NULL),
per AS (SELECT a.customer_id, CAST(tx.created_at AS DATE) AS day,
               CAST(sum(tx.amount_kzt) AS DECIMAL(28,2)) AS outflow_kzt
        FROM tx JOIN accounts a ON tx.from_account_id = a.account_id GROUP BY 1, 2)
SELECT per.customer_id, per.day, per.outflow_kzt, c.daily_limit_kzt
FROM per JOIN bank_customers c ON per.customer_id = c.customer_id
WHERE c.daily_limit_kzt IS NOT NULL AND per.outflow_kzt > c.daily_limit_kzt
"""


def run_daily_limit_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_limit_breaches(t.bank_customers, t.accounts, t.transactions)


# ---------------------------------------------------------------------------
# Customer balance summary


def rates_to_kzt_at(rates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Winning version per currency into KZT at one instant (small: one row per currency)."""
    at = F.lit(as_of).cast("timestamp")
    valid = rates.filter(
        (F.col("to_currency") == "KZT")
        & (F.col("valid_from") <= at)
        & (F.col("valid_to").isNull() | (at <= F.col("valid_to")))
    )
    return valid.groupBy(F.col("from_currency").alias("currency")).agg(
        F.max_by("rate", F.struct("valid_from", "rate_id")).alias("rate")
    )


def customer_balance_summary(
    customers: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    transactions: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Per active account: KZT balance, customer total, limit use and rank of the total."""
    at_rates = rates_to_kzt_at(rates, as_of).filter(F.col("currency") != "KZT")
    # At most one row per currency code in the rates table: a bounded broadcast.
    acc = (
        accounts.filter(F.col("is_active"))
        .join(customers.select("customer_id", "iin", "full_name", "email", "daily_limit_kzt"), "customer_id")
        .join(F.broadcast(at_rates), "currency", "left")
    )
    rate = F.when(F.col("currency") == "KZT", F.lit(1).cast("decimal(18,8)")).otherwise(F.col("rate"))
    acc = acc.withColumn("_kzt", F.col("balance") * rate)
    totals = acc.groupBy("customer_id").agg(F.sum("_kzt").alias("_total"))
    outflow = customer_daily_outflow(customers, accounts, transactions, as_of.date()).select(
        "customer_id", F.col("outflow_kzt").alias("_outflow")
    )
    rows = acc.join(totals, "customer_id").join(outflow, "customer_id", "left")
    util = F.when(
        F.col("daily_limit_kzt").isNull() | (F.col("daily_limit_kzt") == 0), F.lit(None)
    ).otherwise(
        round_half_up(
            F.coalesce(F.col("_outflow"), F.lit(0)) * F.lit(100) / F.col("daily_limit_kzt"), 2, 18
        )
    )
    shaped = rows.select(
        "customer_id",
        "iin",
        "full_name",
        "email",
        "account_id",
        "account_number",
        "currency",
        "balance",
        money("_kzt").alias("balance_kzt"),
        money("_total").alias("total_balance_kzt"),
        "daily_limit_kzt",
        util.cast("decimal(18,2)").alias("daily_limit_util_pct"),
        "_total",
    )
    ranked = global_rank(shaped, [SortKey("_total", ascending=False, nulls_first=True)], "balance_rank")
    return ranked.drop("_total")


CUSTOMER_BALANCE_SUMMARY_SQL = """
WITH r AS (
  SELECT from_currency AS currency, arg_max(rate, (valid_from, rate_id)) AS rate
  FROM exchange_rates
  WHERE to_currency = 'KZT' AND valid_from <= TIMESTAMPTZ '2024-06-11 18:00:00+00'
    AND (valid_to IS NULL OR TIMESTAMPTZ '2024-06-11 18:00:00+00' <= valid_to)
  GROUP BY 1),
acc AS (
  SELECT a.*, c.iin, c.full_name, c.email, c.daily_limit_kzt,
         CAST(a.balance AS DECIMAL(38,10)) * (CASE WHEN a.currency = 'KZT' THEN 1 ELSE r.rate END) AS kzt
  FROM accounts a JOIN bank_customers c ON a.customer_id = c.customer_id
  LEFT JOIN r ON a.currency = r.currency
  WHERE a.is_active),
tot AS (SELECT customer_id, sum(kzt) AS total FROM acc GROUP BY 1),
tx AS (SELECT DISTINCT * FROM transactions
       WHERE status = 'completed' AND CAST(created_at AS DATE) = DATE '2024-06-11'),
outf AS (SELECT a.customer_id, sum(tx.amount_kzt) AS o FROM tx JOIN accounts a
         ON tx.from_account_id = a.account_id GROUP BY 1)
SELECT acc.customer_id, acc.iin, acc.full_name, acc.email, acc.account_id, acc.account_number,
       acc.currency, acc.balance, CAST(round(acc.kzt, 2) AS DECIMAL(18,2)) AS balance_kzt,
       CAST(round(tot.total, 2) AS DECIMAL(18,2)) AS total_balance_kzt, acc.daily_limit_kzt,
       CAST(CASE WHEN acc.daily_limit_kzt IS NULL OR acc.daily_limit_kzt = 0 THEN NULL
            ELSE round(CAST(coalesce(outf.o, 0) AS DECIMAL(38,10)) * 100 / acc.daily_limit_kzt, 2) END
            AS DECIMAL(18,2)) AS daily_limit_util_pct,
       CAST(rank() OVER (ORDER BY tot.total DESC NULLS FIRST) AS INTEGER) AS balance_rank
FROM acc JOIN tot ON acc.customer_id = tot.customer_id
LEFT JOIN outf ON acc.customer_id = outf.customer_id
"""


def run_customer_balance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_balance_summary(t.bank_customers, t.accounts, t.exchange_rates, t.transactions)


# ---------------------------------------------------------------------------
# Account activity


def dormant_active_accounts(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Active accounts never sender nor payee of a completed transaction."""
    touched = transactions.filter(F.col("status") == "completed").select(
        F.explode(F.array("from_account_id", "to_account_id")).alias("account_id")
    ).filter(F.col("account_id").isNotNull()).distinct()
    return (
        accounts.filter(F.col("is_active"))
        .join(touched, "account_id", "left_anti")
        .select("account_id", "customer_id", "currency", "balance")
    )


DORMANT_ACTIVE_ACCOUNTS_SQL = """
SELECT account_id, customer_id, currency, balance FROM accounts a
WHERE is_active AND NOT EXISTS (
  SELECT 1 FROM transactions t WHERE t.status = 'completed'
   AND (t.from_account_id = a.account_id OR t.to_account_id = a.account_id))
"""


def run_dormant_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dormant_active_accounts(t.accounts, t.transactions)


def two_way_accounts(transactions: DataFrame) -> DataFrame:
    """Accounts that both sent and received completed transfers."""
    tx = one_per_key(
        transactions.filter((F.col("type") == "transfer") & (F.col("status") == "completed")).select(
            "transaction_id", "from_account_id", "to_account_id"
        ),
        "transaction_id",
    )
    sent = tx.filter(F.col("from_account_id").isNotNull()).groupBy(
        F.col("from_account_id").alias("account_id")
    ).agg(F.count(F.lit(1)).alias("sent_count"))
    received = tx.filter(F.col("to_account_id").isNotNull()).groupBy(
        F.col("to_account_id").alias("account_id")
    ).agg(F.count(F.lit(1)).alias("received_count"))
    return sent.join(received, "account_id")


TWO_WAY_ACCOUNTS_SQL = """
WITH tx AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id FROM transactions
            WHERE type = 'transfer' AND status = 'completed'),
s AS (SELECT from_account_id AS account_id, count(*) AS sent_count FROM tx
      WHERE from_account_id IS NOT NULL GROUP BY 1),
r AS (SELECT to_account_id AS account_id, count(*) AS received_count FROM tx
      WHERE to_account_id IS NOT NULL GROUP BY 1)
SELECT s.account_id, sent_count, received_count FROM s JOIN r ON s.account_id = r.account_id
"""


def run_two_way_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return two_way_accounts(Tables(spark, tables_dir).transactions)


def active_accounts_by_customer(accounts: DataFrame) -> DataFrame:
    """Active account count and sorted distinct currencies per customer."""
    return (
        accounts.filter(F.col("is_active"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("active_accounts"),
            F.sort_array(F.collect_set("currency")).alias("currencies"),
        )
    )


ACTIVE_ACCOUNTS_BY_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS active_accounts, list_sort(list_distinct(list(currency))) AS currencies
FROM accounts WHERE is_active GROUP BY customer_id
"""


def run_active_accounts_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_accounts_by_customer(Tables(spark, tables_dir).accounts)


def customer_email_lookup(customers: DataFrame, email: str) -> DataFrame:
    """Customers whose e-mail equals ``email`` ignoring letter case only."""
    return customers.filter(F.lower(F.col("email")) == F.lower(F.lit(email))).select(
        "customer_id", "iin", "full_name", "email", "status"
    )


def most_shared_email(customers: DataFrame) -> str | None:
    """The lower-cased address held by most customers (ties: smallest address)."""
    row = (
        customers.filter(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("e"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("e"))
        .first()
    )
    return row["e"] if row else None


CUSTOMER_EMAIL_LOOKUP_SQL = """
WITH pick AS (SELECT lower(email) AS e FROM bank_customers WHERE email IS NOT NULL
              GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT customer_id, iin, full_name, email, status FROM bank_customers
WHERE lower(email) = (SELECT e FROM pick)
"""


def run_customer_email_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Looks up the most shared address, a lookup that returns several customers."""
    customers = Tables(spark, tables_dir).bank_customers
    return customer_email_lookup(customers, most_shared_email(customers) or "")


def recent_transactions_by_account(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest transactions sent from each account.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a busy account ships at most ``k`` rows per map task.
    """
    tx = one_per_key(
        transactions.filter(F.col("from_account_id").isNotNull() & F.col("created_at").isNotNull()).select(
            "from_account_id", "transaction_id", "created_at", "amount", "currency", "status"
        ),
        "transaction_id",
    )
    w = Window.partitionBy("from_account_id").orderBy(F.col("created_at").desc(), F.col("transaction_id").desc())
    return (
        tx.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("from_account_id", "position", "transaction_id", "created_at", "amount", "currency", "status")
    )


RECENT_TRANSACTIONS_BY_ACCOUNT_SQL = """
WITH tx AS (SELECT DISTINCT from_account_id, transaction_id, created_at, amount, currency, status
            FROM transactions WHERE from_account_id IS NOT NULL AND created_at IS NOT NULL),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY from_account_id
                ORDER BY created_at DESC, transaction_id DESC) AS INTEGER) AS position FROM tx)
SELECT from_account_id, position, transaction_id, created_at, amount, currency, status
FROM n WHERE position <= 10
"""


def run_recent_transactions_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_transactions_by_account(Tables(spark, tables_dir).transactions)


# ---------------------------------------------------------------------------
# Monthly summaries


def salary_batch_summary(transactions: DataFrame) -> DataFrame:
    """Salary count and KZT total per UTC completion month (NULL month kept)."""
    tx = one_per_key(
        transactions.select("transaction_id", "completed_at", "type", "amount_kzt"), "transaction_id"
    )
    is_salary = F.col("type") == "salary"
    return tx.groupBy(F.trunc(utc_date("completed_at"), "month").alias("month")).agg(
        F.count_if(is_salary).alias("salary_count"),
        F.sum(F.when(is_salary, F.col("amount_kzt"))).cast("decimal(28,2)").alias("total_salary_kzt"),
    )


SALARY_BATCH_SUMMARY_SQL = """
WITH tx AS (SELECT DISTINCT transaction_id, completed_at, type, amount_kzt FROM transactions)
SELECT CAST(date_trunc('month', CAST(completed_at AS DATE)) AS DATE) AS month,
       count(*) FILTER (WHERE type = 'salary') AS salary_count,
       CAST(sum(amount_kzt) FILTER (WHERE type = 'salary') AS DECIMAL(28,2)) AS total_salary_kzt
FROM tx GROUP BY 1
"""


def refresh_salary_batch_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Recompute the stored monthly salary summary whole and publish it.

    Readers see the previous version until the new one is committed.
    """
    summary = salary_batch_summary(Tables(spark, tables_dir).transactions)
    store = job_tables(spark, "salary_batch_summary", root)
    store.publish({"salary_batch_summary": summary})
    return store.read("salary_batch_summary")


def run_salary_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_salary_batch_summary(spark, tables_dir)


def currency_flow_matrix(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly completed transfers between account currencies: count and KZT volume.

    Pre-aggregated per (month, sender, payee) before the account joins, so a
    busy pair of accounts crosses the join as one row.
    """
    tx = one_per_key(
        transactions.filter(
            (F.col("status") == "completed")
            & (F.col("type") == "transfer")
            & F.col("created_at").isNotNull()
            & F.col("from_account_id").isNotNull()
            & F.col("to_account_id").isNotNull()
        ).select("transaction_id", "from_account_id", "to_account_id", "created_at", "amount_kzt"),
        "transaction_id",
    )
    pairs = tx.groupBy(
        F.trunc(utc_date("created_at"), "month").alias("month"), "from_account_id", "to_account_id"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_kzt").alias("_v"))
    cur = accounts.select("account_id", "currency")
    joined = pairs.join(
        cur.select(F.col("account_id").alias("from_account_id"), F.col("currency").alias("from_currency")),
        "from_account_id",
    ).join(
        cur.select(F.col("account_id").alias("to_account_id"), F.col("currency").alias("to_currency")),
        "to_account_id",
    )
    return joined.groupBy("month", "from_currency", "to_currency").agg(
        F.sum("_n").cast("long").alias("tx_count"), F.sum("_v").cast("decimal(28,2)").alias("volume_kzt")
    )


CURRENCY_FLOW_MATRIX_SQL = """
WITH tx AS (SELECT DISTINCT * FROM transactions
            WHERE status = 'completed' AND type = 'transfer' AND created_at IS NOT NULL)
SELECT CAST(date_trunc('month', CAST(tx.created_at AS DATE)) AS DATE) AS month,
       fa.currency AS from_currency, ta.currency AS to_currency, count(*) AS tx_count,
       CAST(sum(tx.amount_kzt) AS DECIMAL(28,2)) AS volume_kzt
FROM tx JOIN accounts fa ON tx.from_account_id = fa.account_id
JOIN accounts ta ON tx.to_account_id = ta.account_id
GROUP BY 1, 2, 3
"""


def run_currency_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return currency_flow_matrix(t.transactions, t.accounts)




# ---------------------------------------------------------------------------
# Exposure and activity


def currency_exposure(accounts: DataFrame, rates: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per account currency: active accounts, their balance, its KZT value at ``as_of`` and share.

    The per-currency table has one row per currency code, so the share over
    all currencies is a window over a handful of rows.
    """
    per_currency = accounts.filter(F.col("is_active")).groupBy("currency").agg(
        F.count(F.lit(1)).alias("active_accounts"), F.sum("balance").cast("decimal(28,2)").alias("total_balance")
    )
    at_rates = rates_to_kzt_at(rates, as_of).filter(F.col("currency") != "KZT")
    priced = per_currency.join(F.broadcast(at_rates), "currency", "left").withColumn(
        "rate_to_kzt",
        F.when(F.col("currency") == "KZT", F.lit(1).cast("decimal(18,8)")).otherwise(F.col("rate")),
    )
    kzt = round_half_up(F.col("total_balance") * F.col("rate_to_kzt"), 2, 28)
    everything = Window.partitionBy()
    return priced.select(
        "currency",
        "active_accounts",
        "total_balance",
        "rate_to_kzt",
        kzt.alias("balance_kzt"),
    ).withColumn(
        "share_pct",
        F.round(F.col("balance_kzt").cast("double") / F.sum(F.col("balance_kzt").cast("double")).over(everything) * 100, 2),
    )


CURRENCY_EXPOSURE_SQL = """
WITH r AS (
  SELECT from_currency AS currency, arg_max(rate, (valid_from, rate_id)) AS rate FROM exchange_rates
  WHERE to_currency = 'KZT' AND valid_from <= TIMESTAMPTZ '2024-06-11 18:00:00+00'
    AND (valid_to IS NULL OR TIMESTAMPTZ '2024-06-11 18:00:00+00' <= valid_to) GROUP BY 1),
c AS (SELECT currency, count(*) AS active_accounts, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
      FROM accounts WHERE is_active GROUP BY 1),
p AS (SELECT c.*, CAST(CASE WHEN c.currency = 'KZT' THEN 1 ELSE r.rate END AS DECIMAL(18,8)) AS rate_to_kzt
      FROM c LEFT JOIN r ON c.currency = r.currency),
k AS (SELECT *, CAST(round(CAST(total_balance AS DECIMAL(38,10)) * rate_to_kzt, 2) AS DECIMAL(28,2)) AS balance_kzt FROM p)
SELECT currency, active_accounts, total_balance, rate_to_kzt, balance_kzt,
       round(CAST(balance_kzt AS DOUBLE) / sum(CAST(balance_kzt AS DOUBLE)) OVER () * 100, 2) AS share_pct
FROM k
"""


def run_currency_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return currency_exposure(t.accounts, t.exchange_rates)


def customer_activity_summary(customers: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per customer: accounts, completed sends and receipts in count and KZT, last completed activity.

    Sends and receipts are aggregated per account first, so a busy account
    crosses the customer join as one row.
    """
    tx = one_per_key(
        transactions.filter(F.col("status") == "completed").select(
            "transaction_id", "from_account_id", "to_account_id", "amount_kzt", "created_at"
        ),
        "transaction_id",
    )
    sent = tx.filter(F.col("from_account_id").isNotNull()).groupBy(F.col("from_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("_sn"), F.sum("amount_kzt").alias("_sv"), F.max("created_at").alias("_sl")
    )
    got = tx.filter(F.col("to_account_id").isNotNull()).groupBy(F.col("to_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("_rn"), F.sum("amount_kzt").alias("_rv"), F.max("created_at").alias("_rl")
    )
    per_account = (
        accounts.select("account_id", "customer_id", "is_active")
        .join(sent, "account_id", "left")
        .join(got, "account_id", "left")
    )
    per_customer = per_account.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count_if(F.col("is_active")).alias("active_account_count"),
        F.coalesce(F.sum("_sn"), F.lit(0)).cast("long").alias("sent_count"),
        F.coalesce(F.sum("_sv"), F.lit(0)).cast("decimal(28,2)").alias("sent_kzt"),
        F.coalesce(F.sum("_rn"), F.lit(0)).cast("long").alias("received_count"),
        F.coalesce(F.sum("_rv"), F.lit(0)).cast("decimal(28,2)").alias("received_kzt"),
        F.greatest(F.max("_sl"), F.max("_rl")).alias("last_activity_at"),
    )
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("account_count", F.lit(0)).cast("long").alias("account_count"),
        F.coalesce("active_account_count", F.lit(0)).cast("long").alias("active_account_count"),
        F.coalesce("sent_count", F.lit(0)).cast("long").alias("sent_count"),
        F.coalesce("sent_kzt", F.lit(0)).cast("decimal(28,2)").alias("sent_kzt"),
        F.coalesce("received_count", F.lit(0)).cast("long").alias("received_count"),
        F.coalesce("received_kzt", F.lit(0)).cast("decimal(28,2)").alias("received_kzt"),
        "last_activity_at",
    )


CUSTOMER_ACTIVITY_SUMMARY_SQL = """
WITH tx AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount_kzt, created_at
            FROM transactions WHERE status = 'completed'),
s AS (SELECT a.customer_id, count(*) AS n, sum(tx.amount_kzt) AS v, max(tx.created_at) AS l
      FROM tx JOIN accounts a ON tx.from_account_id = a.account_id GROUP BY 1),
r AS (SELECT a.customer_id, count(*) AS n, sum(tx.amount_kzt) AS v, max(tx.created_at) AS l
      FROM tx JOIN accounts a ON tx.to_account_id = a.account_id GROUP BY 1),
ac AS (SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE is_active) AS na FROM accounts GROUP BY 1)
SELECT c.customer_id, coalesce(ac.n, 0) AS account_count, coalesce(ac.na, 0) AS active_account_count,
       coalesce(s.n, 0) AS sent_count, CAST(coalesce(s.v, 0) AS DECIMAL(28,2)) AS sent_kzt,
       coalesce(r.n, 0) AS received_count, CAST(coalesce(r.v, 0) AS DECIMAL(28,2)) AS received_kzt,
       CASE WHEN s.l IS NULL THEN r.l WHEN r.l IS NULL THEN s.l ELSE greatest(s.l, r.l) END AS last_activity_at
FROM bank_customers c LEFT JOIN ac ON c.customer_id = ac.customer_id
LEFT JOIN s ON c.customer_id = s.customer_id LEFT JOIN r ON c.customer_id = r.customer_id
"""


def run_customer_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_activity_summary(t.bank_customers, t.accounts, t.transactions)


# ---------------------------------------------------------------------------
# Account statement


def statement_legs(transactions: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Each account side of every distinct completed transaction, in the account's currency.

    A completed transaction is booked at ``completed_at``, or ``created_at``
    when that is missing; rows with neither are left out.  The payer's leg is
    a debit of ``amount`` converted from the transaction currency at the rate
    valid at booking; the payee's leg is a credit of ``amount`` times the
    stored ``exchange_rate`` (transaction currency to payee currency), or the
    rate valid at booking when none is stored.  A self-transfer gives both
    legs.  ``leg_amount`` is NULL when no rate converts the amount.

    Columns: account_id, booked_at, is_credit, leg_amount.
    """
    tx = one_per_key(
        transactions.filter(F.col("status") == "completed").select(
            "transaction_id",
            "from_account_id",
            "to_account_id",
            "amount",
            "currency",
            "exchange_rate",
            F.coalesce("completed_at", "created_at").alias("booked_at"),
        ),
        "transaction_id",
    ).filter(F.col("booked_at").isNotNull())
    # One scan and one dedupe; each transaction then fans out into its legs.
    sides = F.array(
        F.struct(
            F.col("from_account_id").alias("account_id"),
            F.lit(None).cast("decimal(18,8)").alias("stored_rate"),
            F.lit(False).alias("is_credit"),
        ),
        F.struct(
            F.col("to_account_id").alias("account_id"),
            F.col("exchange_rate").alias("stored_rate"),
            F.lit(True).alias("is_credit"),
        ),
    )
    legs = (
        tx.select("booked_at", "amount", "currency", F.inline(sides))
        .filter(F.col("account_id").isNotNull())
    )
    legs = legs.join(accounts.select("account_id", F.col("currency").alias("account_currency")), "account_id")
    priced = RateTimeline(rates).attach(
        legs, F.col("currency"), F.col("account_currency"), F.col("booked_at"), "booking_rate"
    )
    rate = F.coalesce(F.col("stored_rate"), F.col("booking_rate"))
    return priced.select("account_id", "booked_at", "is_credit", money(F.col("amount") * rate).alias("leg_amount"))


def account_statement(transactions: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly statement per account, reconciled against the stored balance.

    One row per account and UTC month with booked movements: debits and
    credits in count and amount, legs that no rate could convert, and the
    opening and closing balance carried forward from zero before the first
    movement.  The account's last month also shows the stored balance and
    its difference from the derived closing balance -- money the completed
    history does not explain.  An account without movements gets one row with
    a NULL month, zero movements and the whole stored balance as difference.

    Legs are summed per (account, month) before anything else is shuffled,
    so a busy account reaches the running window as one row per month; the
    window partitions by account over that small table.
    """
    per_month = (
        statement_legs(transactions, accounts, rates)
        .groupBy("account_id", F.trunc(utc_date("booked_at"), "month").alias("month"))
        .agg(
            F.count_if(~F.col("is_credit")).alias("debit_count"),
            F.coalesce(F.sum(F.when(~F.col("is_credit"), F.col("leg_amount"))), F.lit(0)).alias("debits"),
            F.count_if(F.col("is_credit")).alias("credit_count"),
            F.coalesce(F.sum(F.when(F.col("is_credit"), F.col("leg_amount"))), F.lit(0)).alias("credits"),
            F.count_if(F.col("leg_amount").isNull()).alias("unpriced_legs"),
        )
    )
    net = F.col("credits") - F.col("debits")
    history = Window.partitionBy("account_id").orderBy("month")
    carried = per_month.select(
        "*",
        F.sum(net).over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_closing"),
        (F.col("month") == F.max("month").over(Window.partitionBy("account_id"))).alias("_last"),
    )
    zero = F.lit(0)
    closing = F.coalesce(F.col("_closing"), zero)
    shows_balance = F.coalesce(F.col("_last"), F.lit(True))
    return accounts.select("account_id", "balance").join(carried, "account_id", "left").select(
        "account_id",
        "month",
        F.coalesce(F.col("_closing") - net, zero).cast("decimal(28,2)").alias("opening_balance"),
        F.coalesce("debit_count", zero).cast("long").alias("debit_count"),
        F.coalesce("debits", zero).cast("decimal(28,2)").alias("debits"),
        F.coalesce("credit_count", zero).cast("long").alias("credit_count"),
        F.coalesce("credits", zero).cast("decimal(28,2)").alias("credits"),
        F.coalesce("unpriced_legs", zero).cast("long").alias("unpriced_legs"),
        closing.cast("decimal(28,2)").alias("closing_balance"),
        F.when(shows_balance, F.col("balance")).alias("stored_balance"),
        F.when(shows_balance, F.col("balance") - closing).cast("decimal(28,2)").alias("balance_difference"),
    )


ACCOUNT_STATEMENT_SQL = """
WITH tx AS (
  SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount, currency, exchange_rate,
         coalesce(completed_at, created_at) AS booked_at
  FROM transactions WHERE status = 'completed' AND coalesce(completed_at, created_at) IS NOT NULL),
legs AS (
  SELECT transaction_id, from_account_id AS account_id, booked_at, amount, currency,
         CAST(NULL AS DECIMAL(18,8)) AS stored_rate, false AS is_credit
  FROM tx WHERE from_account_id IS NOT NULL
  UNION ALL
  SELECT transaction_id, to_account_id, booked_at, amount, currency, exchange_rate, true
  FROM tx WHERE to_account_id IS NOT NULL),
la AS (SELECT legs.*, a.currency AS account_currency FROM legs JOIN accounts a ON legs.account_id = a.account_id),
pick AS (
  SELECT la.transaction_id, la.is_credit, arg_max(r.rate, (r.valid_from, r.rate_id)) AS rate
  FROM la JOIN exchange_rates r ON r.from_currency = la.currency AND r.to_currency = la.account_currency
   AND r.valid_from <= la.booked_at AND (r.valid_to IS NULL OR la.booked_at <= r.valid_to)
  WHERE la.currency <> la.account_currency GROUP BY 1, 2),
priced AS (
  SELECT la.account_id, la.booked_at, la.is_credit,
         CAST(round(CAST(la.amount AS DECIMAL(38,10)) * coalesce(la.stored_rate,
              CASE WHEN la.currency = la.account_currency THEN 1 ELSE pick.rate END), 2) AS DECIMAL(18,2)) AS leg_amount
  FROM la LEFT JOIN pick ON la.transaction_id = pick.transaction_id AND la.is_credit = pick.is_credit),
m AS (
  SELECT account_id, CAST(date_trunc('month', CAST(booked_at AS DATE)) AS DATE) AS month,
         count(*) FILTER (WHERE NOT is_credit) AS debit_count,
         coalesce(sum(leg_amount) FILTER (WHERE NOT is_credit), 0) AS debits,
         count(*) FILTER (WHERE is_credit) AS credit_count,
         coalesce(sum(leg_amount) FILTER (WHERE is_credit), 0) AS credits,
         count(*) FILTER (WHERE leg_amount IS NULL) AS unpriced_legs
  FROM priced GROUP BY 1, 2),
s AS (
  SELECT *, sum(credits - debits) OVER (PARTITION BY account_id ORDER BY month) AS closing,
         row_number() OVER (PARTITION BY account_id ORDER BY month DESC) = 1 AS is_last
  FROM m)
SELECT a.account_id, s.month,
       CAST(coalesce(s.closing - (s.credits - s.debits), 0) AS DECIMAL(28,2)) AS opening_balance,
       coalesce(s.debit_count, 0) AS debit_count, CAST(coalesce(s.debits, 0) AS DECIMAL(28,2)) AS debits,
       coalesce(s.credit_count, 0) AS credit_count, CAST(coalesce(s.credits, 0) AS DECIMAL(28,2)) AS credits,
       coalesce(s.unpriced_legs, 0) AS unpriced_legs,
       CAST(coalesce(s.closing, 0) AS DECIMAL(28,2)) AS closing_balance,
       CASE WHEN s.is_last IS NOT FALSE THEN a.balance END AS stored_balance,
       CASE WHEN s.is_last IS NOT FALSE THEN CAST(a.balance - coalesce(s.closing, 0) AS DECIMAL(28,2)) END
         AS balance_difference
FROM accounts a LEFT JOIN s ON a.account_id = s.account_id
"""


def run_account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return account_statement(t.transactions, t.accounts, t.exchange_rates)
