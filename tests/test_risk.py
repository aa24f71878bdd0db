"""Reversal model: scores every pending transaction once, and is no worse than the base rate on held-out rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tallyframe.plans import risk as R
from tallyframe.sources.tables import Tables


def test_held_out_log_loss_not_worse_than_base_rate(spark, sf001):
    t = Tables(spark, sf001)
    features = R.reversal_features(t.transactions, t.accounts, t.bank_customers).cache()
    model = R.train_reversal_model(features)
    held = R.score(model, features.filter(F.col("label").isNotNull() & R.holdout_flag()))
    rows = held.select("label", "reversal_risk").collect()
    train_rate = features.filter(F.col("label").isNotNull() & ~R.holdout_flag()).agg(F.avg("label")).first()[0]
    eps = 1e-9

    def loss(p, y):
        p = min(max(p, eps), 1 - eps)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.reversal_risk, r.label) for r in rows) / len(rows)
    base_loss = sum(loss(train_rate, r.label) for r in rows) / len(rows)
    assert model_loss <= base_loss * 1.02
    mean_p = sum(r.reversal_risk for r in rows) / len(rows)
    assert abs(mean_p - train_rate) < 0.02


def test_every_pending_transaction_scored_once(spark, sf001):
    t = Tables(spark, sf001)
    out = R.run_reversal_risk_model(spark, sf001)
    pending = t.transactions.filter("status = 'pending'").select("transaction_id").distinct().count()
    assert out.count() == pending == out.select("transaction_id").distinct().count()
    bad = out.filter((F.col("reversal_risk") < 0) | (F.col("reversal_risk") > 1) | F.col("reversal_risk").isNull())
    assert bad.count() == 0


def test_risk_scores_rank_later_reversals_first(spark, sf001, odd_dir):
    t = Tables(spark, sf001)
    scored = R.reversal_risk_scores(t.transactions, t.transaction_context).toPandas()
    assert scored.transaction_id.is_unique and scored.risk.between(0, 1).all()
    held = scored[scored.scored_set == "held_out"]
    a, b = (held[held.status == s].risk.to_numpy() for s in ("reversed", "completed"))
    won = ((a[:, None] > b) + (a[:, None] == b) / 2).mean()
    quality = R.ranking_quality(spark.createDataFrame(scored)).first()
    assert (quality.reversed, quality.completed) == (len(a), len(b)) and abs(quality.ordered_pairs - won) < 1e-9
    assert won >= 0.8
    again = R.reversal_risk_scores(t.transactions.repartition(7), t.transaction_context).toPandas()
    assert dict(zip(again.transaction_id, again.risk)) == dict(zip(scored.transaction_id, scored.risk))
    assert R.run_reversal_risk_scores(spark, odd_dir).filter("risk is null").isEmpty()
    without = R.reversal_risk_scores(t.transactions.filter("status = 'pending'"), t.transaction_context)
    assert {r.risk for r in without.select("risk").distinct().collect()} == {0.5}


def test_transactions_of_a_busy_sender_are_spread(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        tx = spark.range(200).selectExpr(
            "id as transaction_id", "cast(0 as long) as from_account_id", "id as to_account_id", "cast(id as decimal(18,2)) as amount_kzt", "'KZT' as currency",
            "'deposit' as type", "element_at(array('pending', 'completed', 'reversed'), cast(id % 3 as int) + 1) as status", "timestamp'2024-01-01' as created_at",
        )
        accounts = spark.range(1).selectExpr("id as account_id", "id as customer_id", "timestamp'2023-01-01' as opened_at")
        customers = spark.range(1).selectExpr("id as customer_id", "'active' as status")
        scored = R.reversal_risk_model(tx, accounts, customers)
        assert scored.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
