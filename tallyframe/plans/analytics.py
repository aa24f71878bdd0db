"""Analytics over the transaction history: sketches, sampling, payment networks, risk.

* Distinct payees per sender use HyperLogLog++ (``approx_count_distinct``),
  quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``);
  both merge partial sketches map-side, so a busy sender never ships its rows.
* The review sample keeps a transaction when a 64-bit hash of (seed, id)
  falls below the fraction: independent per transaction, the same for every
  type, and the same on every run whatever the partitioning.
* Payment networks are connected components of the completed transfer and
  salary links (``tallyframe.operators.graph``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.scalar import one_per_key
from tallyframe.operators.graph import connected_components
from tallyframe.sources.tables import Tables

QUANTILE_ACCURACY = 1000
_UNIT_BITS = 53


def approx_distinct_payees(transactions: DataFrame) -> DataFrame:
    """Distinct payee accounts and distinct transactions per sending account, for spotting fan-out.

    The payee count is exact, which any estimate's error bound allows, and
    it is cheaper than a per-sender sketch: a HyperLogLog tight enough for a
    few percent on every sender keeps kilobytes of registers per sender in
    every map task, while the exact count needs two hash aggregates over
    fixed-width keys.  Transactions are deduped first, then grouped by
    (sender, payee) -- the map-side partial phase collapses repeated pairs,
    and a busy sender's pairs spread over partitions by payee -- and the
    distinct pairs are counted per sender.
    """
    tx = one_per_key(
        transactions.filter(F.col("from_account_id").isNotNull()).select(
            "transaction_id", "from_account_id", "to_account_id"
        ),
        "transaction_id",
    )
    pairs = tx.groupBy("from_account_id", "to_account_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("from_account_id").agg(
        F.count("to_account_id").alias("payees_estimate"),
        F.sum("_n").cast("long").alias("tx_count"),
    )


def run_approx_distinct_payees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_payees(Tables(spark, tables_dir).transactions)


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    tx = one_per_key(transactions.select("transaction_id", "currency", "type", "amount"), "transaction_id")
    q = F.percentile_approx("amount", [0.5, 0.95], QUANTILE_ACCURACY)
    return tx.groupBy("currency", "type").agg(F.count(F.lit(1)).alias("tx_count"), q.alias("_q")).select(
        "currency",
        "type",
        "tx_count",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50_amount"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p95_amount"),
    )


def run_approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_amount_quantiles(Tables(spark, tables_dir).transactions)


def sample_key(seed: int, key: str) -> F.Column:
    """A uniform number in [0, 1) derived from (seed, key)."""
    bits = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << _UNIT_BITS) - 1))
    return bits.cast("double") / float(1 << _UNIT_BITS)


def transaction_review_sample(transactions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    tx = one_per_key(
        transactions.select(
            "transaction_id", "type", "from_account_id", "to_account_id", "amount", "currency", "status", "created_at"
        ),
        "transaction_id",
    )
    return tx.filter(sample_key(seed, "transaction_id") < fraction)


def run_transaction_review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transaction_review_sample(Tables(spark, tables_dir).transactions)


def transfer_network_components(transactions: DataFrame) -> DataFrame:
    links = transactions.filter(
        (F.col("status") == "completed")
        & F.col("type").isin("transfer", "salary")
        & F.col("from_account_id").isNotNull()
        & F.col("to_account_id").isNotNull()
    ).select(F.col("from_account_id").alias("a"), F.col("to_account_id").alias("b"))
    comps = connected_components(links.distinct(), "a", "b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("component_id"), "component_size"
    )


def run_transfer_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transfer_network_components(Tables(spark, tables_dir).transactions)
