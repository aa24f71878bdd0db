"""Reversal risk: learn from settled transactions which ones get reversed, score pending ones.

Training rows are distinct transactions with status ``completed`` (label 0)
or ``reversed`` (label 1); pending transactions are scored.  Features are
computed with DataFrame expressions and joins: log KZT amount, type, foreign
currency, self-transfer, missing legs, UTC hour and weekday, age of the
sending account, and the sender's normalised customer status.  The model is
Spark ML logistic regression, trained distributedly; rows are split into
training and held-out sets by a hash of the transaction id, so the split is
the same on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.scalar import one_per_key
from tallyframe.plans.analytics import sample_key
from tallyframe.session import reliable_checkpoint
from tallyframe.sources.tables import Tables
from tallyframe.sources.versioned import fresh_root, job_tables

HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 17
NUMERIC = ["log_amount", "foreign", "self_transfer", "no_sender", "no_payee", "hour", "weekday", "account_age_days"]
CATEGORICAL = ["type", "sender_status"]


def reversal_features(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    tx = one_per_key(
        transactions.filter(F.col("status").isin("completed", "reversed", "pending")).select(
            "transaction_id", "from_account_id", "to_account_id", "amount_kzt", "currency", "type", "status", "created_at"
        ),
        "transaction_id",
    )
    sender = accounts.select(
        F.col("account_id").alias("from_account_id"), "customer_id", F.col("opened_at").alias("_opened")
    ).join(
        customers.select("customer_id", F.lower(F.trim("status")).alias("sender_status")), "customer_id", "left"
    )
    j = tx.join(sender, "from_account_id", "left")
    age = F.datediff(F.col("created_at"), F.col("_opened")).cast("double")
    return j.select(
        "transaction_id",
        "from_account_id",
        "amount_kzt",
        "status",
        F.when(F.col("status") == "reversed", 1.0).when(F.col("status") == "completed", 0.0).alias("label"),
        F.log1p(F.greatest(F.coalesce(F.col("amount_kzt").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        (F.col("currency") != "KZT").cast("double").alias("foreign"),
        F.coalesce((F.col("from_account_id") == F.col("to_account_id")).cast("double"), F.lit(0.0)).alias("self_transfer"),
        F.col("from_account_id").isNull().cast("double").alias("no_sender"),
        F.col("to_account_id").isNull().cast("double").alias("no_payee"),
        F.coalesce(F.hour("created_at").cast("double"), F.lit(12.0)).alias("hour"),
        F.coalesce(F.dayofweek("created_at").cast("double"), F.lit(4.0)).alias("weekday"),
        F.coalesce(age, F.lit(0.0)).alias("account_age_days"),
        F.coalesce(F.col("type"), F.lit("unknown")).alias("type"),
        F.coalesce(F.col("sender_status"), F.lit("none")).alias("sender_status"),
    )


def holdout_flag() -> F.Column:
    return sample_key(SPLIT_SEED, "transaction_id") < HOLDOUT_FRACTION


def reversal_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


def train_reversal_model(features: DataFrame) -> PipelineModel:
    train = features.filter(F.col("label").isNotNull() & ~holdout_flag())
    return reversal_pipeline().fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("reversal_risk", vector_to_array("probability")[1])


def reversal_risk_model(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Pending transactions with their predicted probability of being reversed."""
    # The join leaves all transactions of a busy sender in one partition, which every pass would read.
    features = reversal_features(transactions, accounts, customers).repartition("transaction_id").cache()
    model = train_reversal_model(features)
    pending = features.filter(F.col("status") == "pending")
    return score(model, pending).select("transaction_id", "from_account_id", "amount_kzt", "type", "reversal_risk")


def run_reversal_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reversal_risk_model(t.transactions, t.accounts, t.bank_customers)


#: Outcomes before this instant are learned from, later ones prove the model.
LEARN_UNTIL = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
ORDER_FACTS = ["channel", "device", "payee", "logins"]


def order_facts(transactions: DataFrame, context: DataFrame) -> DataFrame:
    """Distinct transactions with what was known when they were ordered, as a few levels for each fact.

    Ages are grouped by powers of two.  A missing fact is a level of its own.
    """
    tx = one_per_key(
        transactions.filter(F.col("status").isin("completed", "reversed", "pending")).select("transaction_id", "status", "created_at"),
        "transaction_id",
    )

    def age(c: str):
        return F.floor(F.log2(F.greatest(F.col(c), F.lit(0)) + 1))

    levels = {
        "channel": F.lower("channel"),
        "device": age("device_age_days"),
        "payee": age("payee_age_days"),
        "logins": F.least(F.col("failed_logins"), F.lit(6)),
    }
    known = context.select("transaction_id", *[c.cast("string").alias(name) for name, c in levels.items()])
    return tx.join(known, "transaction_id", "left").fillna("none", ORDER_FACTS)


def learn_order_risk(facts: DataFrame, until: dt.datetime = LEARN_UNTIL) -> PipelineModel | None:
    """Logistic regression on outcomes before ``until``; None unless both outcomes occur.

    Transactions with equal facts are counted first.  The model learns from
    one weighted row for each combination, a number that does not grow with
    the table, in a fixed order that makes its scores repeatable.
    """
    past = facts.filter((F.col("created_at") < F.lit(until)) & F.col("status").isin("completed", "reversed"))
    cells = past.groupBy((F.col("status") == "reversed").cast("double").alias("label"), *ORDER_FACTS).agg(F.count(F.lit(1)).cast("double").alias("n"))
    cells = reliable_checkpoint(cells.coalesce(1).sortWithinPartitions("label", *ORDER_FACTS))
    if cells.select("label").distinct().count() < 2:
        return None
    indexer = StringIndexer(inputCols=ORDER_FACTS, outputCols=[f"{c}_idx" for c in ORDER_FACTS], handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f"{c}_vec" for c in ORDER_FACTS], dropLast=False)
    assembler = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features")
    model = LogisticRegression(weightCol="n", regParam=1e-4, standardization=False, maxIter=100)
    return Pipeline(stages=[indexer, encoder, assembler, model]).fit(cells)


def reversal_risk_scores(transactions: DataFrame, context: DataFrame, until: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """Risk of reversal of pending transactions, and of those with an outcome since ``until`` as proof."""
    facts = reliable_checkpoint(order_facts(transactions, context))
    model = learn_order_risk(facts, until)
    pending = F.col("status") == "pending"
    scored = facts.filter(pending | (F.col("created_at") >= F.lit(until)))
    scored = scored.withColumn("risk", F.lit(0.5)) if model is None else score(model, scored).withColumnRenamed("reversal_risk", "risk")
    return scored.select("transaction_id", F.when(pending, "pending").otherwise("held_out").alias("scored_set"), "risk", "status")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Share of (reversed, completed) pairs in which the reversed one has the higher risk; equal risks count half.

    Transactions with equal facts have equal risks, so the window runs over few rows.
    """
    by_risk = scored.filter("scored_set = 'held_out'").groupBy("risk").agg(
        F.count_if(F.col("status") == "reversed").alias("reversed"), F.count_if(F.col("status") == "completed").alias("completed")
    )
    below = F.sum("completed").over(Window.orderBy("risk")) - F.col("completed") / 2
    totals = by_risk.withColumn("_won", F.col("reversed") * below).agg(
        F.sum("reversed").alias("reversed"), F.sum("completed").alias("completed"), F.sum("_won").alias("_won")
    )
    return totals.select("reversed", "completed", F.try_divide("_won", F.col("reversed") * F.col("completed")).alias("ordered_pairs"))


def run_reversal_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the scores together with their quality on held-out outcomes, and returns the scores."""
    t = Tables(spark, tables_dir)
    scored = reliable_checkpoint(reversal_risk_scores(t.transactions, t.transaction_context))
    scores = scored.drop("status")
    job_tables(spark, "reversal_risk_scores", fresh_root(spark)).publish({"scores": scores, "quality": ranking_quality(scored)})
    return scores
