"""Ingest and layout jobs against reference SQL; sketches, sampling and components against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import analytics as N
from tallyframe.plans import ingest as G
from tallyframe.sources.tables import Tables
from tests.oracle import assert_same

CASES = [
    (G.run_ingest_transactions, G.INGEST_TRANSACTIONS_SQL),
    (G.run_ingest_transfer_requests, G.INGEST_TRANSFER_REQUESTS_SQL),
    (G.run_transactions_clustered_layout, G.TRANSACTIONS_CLUSTERED_LAYOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_clustered_files_are_sorted_by_account_then_time(spark, sf001):
    df = G.run_transactions_clustered_layout(spark, sf001)
    rows = df.select(F.input_file_name().alias("f"), "from_account_id", "created_at").collect()
    per_file = defaultdict(list)
    for r in rows:
        per_file[r.f].append((r.from_account_id is not None, r.from_account_id or 0, r.created_at is not None, r.created_at))
    assert len(per_file) > 1
    for keys in per_file.values():
        simple = [(a, b) for a, b, _, _ in keys]
        assert simple == sorted(simple)


def test_ingest_rerun_leaves_table_unchanged(spark, odd_dir):
    first = sorted(map(tuple, G.run_ingest_transactions(spark, odd_dir).collect()), key=repr)
    second = sorted(map(tuple, G.run_ingest_transactions(spark, odd_dir).collect()), key=repr)
    assert first == second


def test_payee_counts_are_exact(spark, sf001):
    t = Tables(spark, sf001).transactions
    est = {r.from_account_id: (r.payees_estimate, r.tx_count) for r in N.approx_distinct_payees(t).collect()}
    exact = t.filter("from_account_id IS NOT NULL").groupBy("from_account_id").agg(
        F.count_distinct("to_account_id").alias("p"), F.count_distinct("transaction_id").alias("n")
    )
    for r in exact.collect():
        e, n = est[r.from_account_id]
        assert e == r.p
        assert n == r.n


def test_quantiles_within_rank_bound(spark, sf001):
    t = Tables(spark, sf001).transactions
    got = {(r.currency, r.type): r for r in N.approx_amount_quantiles(t).collect()}
    groups = defaultdict(list)
    for r in t.dropDuplicates(["transaction_id"]).select("currency", "type", "amount").collect():
        groups[(r.currency, r.type)].append(r.amount)
    assert set(got) == set(groups)
    for key, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        row = got[key]
        assert row.tx_count == n
        for q, value in ((0.5, row.p50_amount), (0.95, row.p95_amount)):
            lo = sum(1 for a in amounts if a < value)
            hi = sum(1 for a in amounts if a <= value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_independent_repeatable_and_sized(spark, sf001):
    t = Tables(spark, sf001).transactions
    a = N.transaction_review_sample(t, 0.05, seed=7)
    b = N.transaction_review_sample(t.repartition(3), 0.05, seed=7)
    ids_a = {r.transaction_id for r in a.collect()}
    assert ids_a == {r.transaction_id for r in b.collect()}
    counts = {r.type: r["count"] for r in t.dropDuplicates(["transaction_id"]).groupBy("type").count().collect()}
    got = {r.type: r["count"] for r in a.groupBy("type").count().collect()}
    for typ, n in counts.items():
        m = got.get(typ, 0)
        assert abs(m - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95)


def test_components_match_union_find(spark, sf001):
    t = Tables(spark, sf001).transactions
    got = {r.account_id: (r.component_id, r.component_size) for r in N.transfer_network_components(t).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = t.filter(
        "status = 'completed' AND type IN ('transfer', 'salary') AND from_account_id IS NOT NULL AND to_account_id IS NOT NULL"
    ).select("from_account_id", "to_account_id").collect()
    for r in links:
        for x in (r.from_account_id, r.to_account_id):
            parent.setdefault(x, x)
        ra, rb = find(r.from_account_id), find(r.to_account_id)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    expected = {x: (min(m), len(m)) for m in members.values() for x in m}
    assert got == expected
