"""Publishing tables as whole new versions, or as appends, atomically across tables.

Plain Parquet has no multi-file commit, so a change never overwrites the
files being read.  Each publish writes every changed table part under a
fresh ``<root>/<table>/version=<v>`` folder and only then appends one commit
record ``<root>/_commits/commit=<v>`` naming, per table, the list of parts
that make up its new version.  Readers resolve a table through the latest
commit that names it, so they see the previous version until the new one is
complete, and several tables changed together become visible together.

A replaced table has one part.  An appended table keeps the parts of its
previous version (or an external base file, such as the raw input) and adds
one part with the new rows, so appending never rewrites history.  Old parts
are kept; nothing is removed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.session import fresh_name, workspace_root


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionedTables:
    """A folder of tables that change only by committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _data_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"

    def _write(self, name: str, df: DataFrame, version: str, keys, order, options) -> str:
        path = self._data_path(name, version)
        out = df.sortWithinPartitions(*order) if order else df
        writer = out.write.mode("errorifexists")
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if keys:
            writer = writer.partitionBy(*keys)
        writer.parquet(path)
        return path

    def publish(
        self,
        tables: dict[str, DataFrame] | None = None,
        appends: dict[str, DataFrame] | None = None,
        partition_by: dict[str, list[str]] | None = None,
        sort_within: dict[str, list[str]] | None = None,
        options: dict[str, dict[str, str]] | None = None,
        base: dict[str, list[str]] | None = None,
    ) -> str:
        """Write ``tables`` (replaced) and ``appends`` (added rows), then commit them together.

        ``base`` names the existing files an appended table starts from when
        it has no committed version yet.
        """
        version = _new_version()
        entries = {}
        for name, df in (tables or {}).items():
            path = self._write(
                name, df, version, (partition_by or {}).get(name), (sort_within or {}).get(name), (options or {}).get(name)
            )
            entries[name] = {"parts": [path], "schema": df.schema.json()}
        for name, df in (appends or {}).items():
            previous = self.current(name)
            parts = previous["parts"] if previous else list((base or {}).get(name, []))
            path = self._write(
                name, df, version, (partition_by or {}).get(name), (sort_within or {}).get(name), (options or {}).get(name)
            )
            entries[name] = {"parts": [*parts, path], "schema": df.schema.json()}
        record = self.spark.createDataFrame([(version, json.dumps(entries))], "version string, tables string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/commit={version}")
        return version

    def current(self, name: str) -> dict | None:
        """Parts and schema of the table's latest committed version, if any."""
        try:
            commits = self.spark.read.schema("version string, tables string").json(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        entry = F.get_json_object("tables", f"$.{name}")
        row = commits.filter(entry.isNotNull()).orderBy(F.col("version").desc()).select(entry.alias("t")).first()
        return json.loads(row["t"]) if row else None

    def read(self, name: str) -> DataFrame:
        """The latest committed version of a table (the union of its parts)."""
        entry = self.current(name)
        if entry is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        schema = StructType.fromJson(json.loads(entry["schema"]))
        out = None
        for path in entry["parts"]:
            reader = self.spark.read.schema(schema)
            if "/version=" in path:
                reader = reader.option("basePath", path)
            part = reader.parquet(path)
            out = part if out is None else out.unionByName(part)
        return out

    def exists(self, name: str) -> bool:
        return self.current(name) is not None


def fresh_root(spark: SparkSession) -> str:
    """A new folder in the workspace, for a run that continues no earlier one."""
    return f"{workspace_root(spark)}/{fresh_name('run')}"


def job_tables(spark: SparkSession, job: str, root: str | None = None) -> VersionedTables:
    """The versioned tables a job writes, under ``root`` or the session workspace."""
    base = root.rstrip("/") if root else workspace_root(spark)
    return VersionedTables(spark, f"{base}/{job}")


def require_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Refuse to publish a table whose key repeats (a partial aggregate, no collect)."""
    clash = df.groupBy(*keys).count().filter(F.col("count") > 1)
    if not clash.isEmpty():
        raise ValueError(f"{what}: key {keys} is not unique")
