"""Customer reports and the retention purge against SQL, odd rows included."""

from __future__ import annotations

import pytest

from tallyframe.plans import retention
from tallyframe.sources.versioned import job_tables


def test_nothing_refers_to_purged_rows(spark, sf001, scratch):
    gone = retention.run_history_retention_purge(spark, sf001, f"{scratch}/purge")
    assert {r.table_name for r in gone.select("table_name").distinct().collect()} == {"transactions", "transaction_context", "accounts", "bank_customers"}
    store = job_tables(spark, "history_retention_purge", f"{scratch}/purge")
    references = [("transaction_context", "transaction_id", "transactions"), ("transactions", "from_account_id", "accounts"), ("transactions", "to_account_id", "accounts"), ("accounts", "customer_id", "bank_customers")]
    for child, column, parent in references:
        purged = gone.filter(gone.table_name == parent).select(gone.row_key.alias(column))
        assert store.read(child).join(purged, column, "left_semi").isEmpty()
