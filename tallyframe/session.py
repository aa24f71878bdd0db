"""Session settings shared by every job.

All jobs compute calendar dates and clock hours in UTC, so the session time
zone is pinned to UTC before any plan is built.  Lineage is cut with reliable
checkpoints in the folder the cluster names in ``spark.checkpoint.dir``; a
fallback under the warehouse folder is set only when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PINNED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet keeps no smallest and largest values for the older timestamp type, so filters on times could skip nothing.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

WORKSPACE_CONF = "spark.tallyframe.workspace"


def build_session(
    master: str | None = None,
    app_name: str = "tallyframe",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        **PINNED_SETTINGS,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Make UTC the session time zone (dates and hours are UTC everywhere)."""
    for key, value in PINNED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint base folder, setting one only if unset.

    The cluster's ``spark.checkpoint.dir`` wins.  Without it the folder goes
    under the warehouse directory, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not base and current:
        # Spark appends a per-application folder to the configured base.
        base = current.rstrip("/").rsplit("/", 1)[0]
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_checkpoints"
    if not current:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def workspace_root(spark: SparkSession) -> str:
    """Folder under which jobs publish the tables they write.

    ``spark.tallyframe.workspace`` overrides it; by default it sits inside the
    checkpoint base folder so that it is shared storage on a cluster.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/tallyframe-tables"


def fresh_name(prefix: str) -> str:
    """A unique folder name for one run of a job."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed
    it, unlike a local one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
