"""Banking reports against their reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyframe.plans import banking as B
from tallyframe.sources import schemas as S
from tests.oracle import assert_same

CASES = [
    (B.run_daily_transaction_report, B.DAILY_TRANSACTION_REPORT_SQL),
    (B.run_flag_large_amount, B.FLAG_LARGE_AMOUNT_SQL),
    (B.run_flag_hourly_burst, B.FLAG_HOURLY_BURST_SQL),
    (B.run_flag_rapid_sequence, B.FLAG_RAPID_SEQUENCE_SQL),
    (B.run_suspicious_activity, B.SUSPICIOUS_ACTIVITY_SQL),
    (B.run_account_daily_turnover, B.ACCOUNT_DAILY_TURNOVER_SQL),
    (B.run_customer_daily_outflow, B.CUSTOMER_DAILY_OUTFLOW_SQL),
    (B.run_daily_limit_breaches, B.DAILY_LIMIT_BREACHES_SQL),
    (B.run_customer_balance_summary, B.CUSTOMER_BALANCE_SUMMARY_SQL),
    (B.run_dormant_active_accounts, B.DORMANT_ACTIVE_ACCOUNTS_SQL),
    (B.run_two_way_accounts, B.TWO_WAY_ACCOUNTS_SQL),
    (B.run_active_accounts_by_customer, B.ACTIVE_ACCOUNTS_BY_CUSTOMER_SQL),
    (B.run_customer_email_lookup, B.CUSTOMER_EMAIL_LOOKUP_SQL),
    (B.run_recent_transactions_by_account, B.RECENT_TRANSACTIONS_BY_ACCOUNT_SQL),
    (B.run_currency_flow_matrix, B.CURRENCY_FLOW_MATRIX_SQL),
    (B.run_salary_batch_summary, B.SALARY_BATCH_SUMMARY_SQL),
    (B.run_currency_exposure, B.CURRENCY_EXPOSURE_SQL),
    (B.run_customer_activity_summary, B.CUSTOMER_ACTIVITY_SUMMARY_SQL),
    (B.run_account_statement, B.ACCOUNT_STATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_account_statement_on_built_rows(spark):
    def ts(*a):
        return dt.datetime(*a)

    d = Decimal
    accounts = spark.createDataFrame(
        [
            (1, 10, "KZ01", "KZT", d("1000.00"), True, ts(2023, 1, 1), None),
            (2, 10, "KZ02", "USD", d("50.00"), True, ts(2023, 1, 1), None),
            (3, 11, "KZ03", "KZT", d("0.00"), True, None, None),
        ],
        S.ACCOUNTS,
    )
    # USD->KZT 500 from January, corrected to 480 from February; no KZT->USD rate.
    rates = spark.createDataFrame(
        [
            (1, "USD", "KZT", d("500"), ts(2024, 1, 1), None),
            (2, "USD", "KZT", d("480"), ts(2024, 2, 1), None),
        ],
        S.EXCHANGE_RATES,
    )
    deposit = (1, None, 1, d("1500.00"), "KZT", d("1"), d("1500.00"), "deposit", "completed",
               ts(2024, 1, 5), ts(2024, 1, 5, 0, 1), "cash")
    rows = [
        deposit,
        deposit,  # an identical copy counts once
        (2, 2, 1, d("10.00"), "USD", d("500"), d("5000.00"), "transfer", "completed",
         ts(2024, 1, 31, 23), ts(2024, 1, 31, 23, 59, 59), None),
        # no completed_at: booked at creation; the USD payee leg has no rate
        (3, 1, 2, d("4800.00"), "KZT", None, d("4800.00"), "transfer", "completed", ts(2024, 2, 10), None, None),
        # USD amount debited from the KZT account at the February rate
        (4, 1, 2, d("2.00"), "USD", d("1"), d("960.00"), "transfer", "completed",
         ts(2024, 2, 20), ts(2024, 2, 20), None),
        (5, 1, 1, d("100.00"), "KZT", d("1"), d("100.00"), "transfer", "completed",
         ts(2024, 2, 21), ts(2024, 2, 21), "self"),
        (6, 1, 2, d("7.00"), "KZT", None, None, "transfer", "pending", ts(2024, 2, 22), None, None),
        (7, 1, None, d("9.00"), "KZT", None, d("9.00"), "withdrawal", "completed", None, None, None),
    ]
    transactions = spark.createDataFrame(rows, S.TRANSACTIONS)
    got = {
        (r.account_id, r.month): r
        for r in B.account_statement(transactions, accounts, rates).collect()
    }
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert set(got) == {(1, jan), (1, feb), (2, jan), (2, feb), (3, None)}

    def shape(r):
        return (r.opening_balance, r.debit_count, r.debits, r.credit_count, r.credits, r.unpriced_legs,
                r.closing_balance, r.stored_balance, r.balance_difference)

    assert shape(got[(1, jan)]) == (0, 0, 0, 2, d("6500.00"), 0, d("6500.00"), None, None)
    assert shape(got[(1, feb)]) == (
        d("6500.00"), 3, d("5860.00"), 1, d("100.00"), 0, d("740.00"), d("1000.00"), d("260.00")
    )
    assert shape(got[(2, jan)]) == (0, 1, d("10.00"), 0, 0, 0, d("-10.00"), None, None)
    assert shape(got[(2, feb)]) == (d("-10.00"), 0, 0, 2, d("2.00"), 1, d("-8.00"), d("50.00"), d("58.00"))
    assert shape(got[(3, None)]) == (0, 0, 0, 0, 0, 0, 0, d("0.00"), d("0.00"))
