"""Delivered lines against a plain loop that judges one after another."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyframe.operators.key_filter import rows_with_likely_keys
from tallyframe.plans.banking import salary_batch_summary
from tallyframe.plans.deliveries import COLUMNS, run_transaction_delivery_load
from tallyframe.sources.tables import Tables
from tallyframe.sources.versioned import job_tables

TYPES, STATUSES = {"transfer", "deposit", "withdrawal", "salary"}, {"pending", "completed", "failed", "reversed"}


def broken_rule(r, held, accounts):
    for name, bound in (("currency", 3), ("type", 20), ("status", 20)):
        if r[name] is not None and len(r[name]) > bound:
            return name, "22001"
    for name in ("transaction_id", "amount", "currency", "type", "status"):
        if r[name] is None:
            return name, "23502"
    for name, holds in (("amount", r.amount >= 0), ("status", r.status in STATUSES), ("type", r.type in TYPES)):
        if not holds:
            return f"transactions_{name}_check", "23514"
    if r.transaction_id in held:
        return "transaction_id", "23505"
    for name in ("from_account_id", "to_account_id"):
        if r[name] is not None and r[name] not in accounts:
            return name, "23503"
    return None, None


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_equals_a_plain_loop_and_loads_once(spark, request, scratch, which):
    tables_dir = request.getfixturevalue(which)
    t = Tables(spark, tables_dir)
    image = lambda r: tuple(r[c] for c in COLUMNS)
    held = {r.transaction_id: image(r) for r in t.transactions.collect()}
    accounts = {r.account_id for r in t.accounts.collect()}
    stored, expected = len(held), {}
    for r in sorted(t.transaction_deliveries.collect(), key=lambda r: (r.delivered_at, r.line_id)):
        rule, state = broken_rule(r, held, accounts)
        if state == "23505" and held[r.transaction_id] == image(r):
            expected[r.line_id] = (r.transaction_id, "repeated", None, None)
        elif rule:
            expected[r.line_id] = (r.transaction_id, "rejected", rule, state)
        else:
            held[r.transaction_id] = image(r)
            expected[r.line_id] = (r.transaction_id, "accepted", None, None)
    root = f"{scratch}/deliveries-{which}"
    store = job_tables(spark, "transaction_delivery_load", root)
    for _ in range(2):  # the second load adds nothing
        out = run_transaction_delivery_load(spark, tables_dir, root).collect()
        assert len(out) == len(expected) and {r.line_id: tuple(r)[1:] for r in out} == expected
        loaded = store.read("transactions")
        assert loaded.select("transaction_id").distinct().count() == len(held) > stored
        assert loaded.count() == t.transactions.count() + len(held) - stored
        assert sorted(map(str, store.read("salary_batch_summary").collect())) == sorted(map(str, salary_batch_summary(loaded).collect()))
    kinds = Counter(r[1] for r in expected.values())
    assert store.read("quarantine").count() == kinds["rejected"] and len(kinds) == 3


def test_key_filter_keeps_every_match(spark):
    large = spark.range(100_000).selectExpr("if(id % 1000 = 0, null, id) k", "id")
    small = spark.range(500).selectExpr("id * 7 + 1 k")
    thinned = rows_with_likely_keys(large, small, "k")
    assert thinned.join(small, "k", "left_semi").count() == large.join(small, "k", "left_semi").count()
    assert thinned.count() < 600
