"""Access audit over the ordered log of GRANT and REVOKE statements.

Holding is a set: granting again changes nothing and one revoke removes a
grant however often it was made, so the final state of every (grantee,
role) membership and every (grantee, object, privilege) grant is the action
of its last statement in (issued_at, stmt_id) order -- a ``max_by``
aggregate per key, with map-side partial aggregation.  Inheritance is the
transitive closure of the final memberships.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.graph import transitive_closure
from tallyframe.sources.tables import Tables

ALL_PRIVILEGES = ["SELECT", "INSERT", "UPDATE", "DELETE"]


def _last_action(df: DataFrame, keys: list[str]) -> DataFrame:
    held = df.groupBy(*keys).agg(
        F.max_by(F.upper("action"), F.struct("issued_at", "stmt_id")).alias("_last")
    )
    return held.filter(F.col("_last") == "GRANT").drop("_last")


def final_memberships(statements: DataFrame) -> DataFrame:
    """(member, role) pairs in force after the last statement, names lower-cased."""
    ms = statements.filter(F.col("role_name").isNotNull()).select(
        F.lower("grantee").alias("member"), F.lower("role_name").alias("role"), "action", "issued_at", "stmt_id"
    )
    return _last_action(ms, ["member", "role"])


def direct_privileges(statements: DataFrame) -> DataFrame:
    """(principal, object_name, privilege) granted directly and not revoked; ALL expanded."""
    priv = F.upper("privilege")
    expanded = statements.filter(F.col("role_name").isNull() & F.col("privilege").isNotNull()).select(
        F.lower("grantee").alias("principal"),
        F.lower("object_name").alias("object_name"),
        F.explode(
            F.when(priv == "ALL", F.array(*[F.lit(p) for p in ALL_PRIVILEGES])).otherwise(F.array(priv))
        ).alias("privilege"),
        "action",
        "issued_at",
        "stmt_id",
    )
    return _last_action(expanded, ["principal", "object_name", "privilege"])


def role_membership_closure(statements: DataFrame) -> DataFrame:
    closure = transitive_closure(final_memberships(statements), "member", "role")
    return closure.select(
        F.col("src").alias("member"), F.col("dst").alias("role"), F.col("depth").cast("int").alias("depth")
    )


def effective_privileges(statements: DataFrame) -> DataFrame:
    direct = direct_privileges(statements)
    closure = role_membership_closure(statements)
    inherited = closure.join(
        direct.withColumnRenamed("principal", "role"), "role"
    ).select(F.col("member").alias("principal"), "object_name", "privilege", F.lit(False).alias("direct"))
    return (
        direct.select("principal", "object_name", "privilege", F.lit(True).alias("direct"))
        .unionByName(inherited)
        .groupBy("principal", "object_name", "privilege")
        .agg(F.bool_or("direct").alias("direct"))
    )


_FINAL_SQL = """
ms AS (
  SELECT member, role FROM (
    SELECT lower(grantee) AS member, lower(role_name) AS role,
           arg_max(upper(action), (issued_at, stmt_id)) AS last
    FROM grant_statements WHERE role_name IS NOT NULL GROUP BY 1, 2) WHERE last = 'GRANT'),
walk(member, role, depth) AS (
  SELECT member, role, 1 FROM ms
  UNION
  SELECT w.member, m.role, w.depth + 1 FROM walk w JOIN ms m ON w.role = m.member WHERE w.depth < 64),
closure AS (SELECT member, role, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2)
"""

ROLE_MEMBERSHIP_CLOSURE_SQL = "WITH RECURSIVE " + _FINAL_SQL + "SELECT member, role, depth FROM closure"

EFFECTIVE_PRIVILEGES_SQL = (
    "WITH RECURSIVE "
    + _FINAL_SQL
    + """,
ex AS (
  SELECT lower(grantee) AS principal, lower(object_name) AS object_name,
         unnest(CASE WHEN upper(privilege) = 'ALL' THEN ['SELECT', 'INSERT', 'UPDATE', 'DELETE']
                     ELSE [upper(privilege)] END) AS privilege,
         action, issued_at, stmt_id
  FROM grant_statements WHERE role_name IS NULL AND privilege IS NOT NULL),
direct AS (
  SELECT principal, object_name, privilege FROM (
    SELECT principal, object_name, privilege, arg_max(upper(action), (issued_at, stmt_id)) AS last
    FROM ex GROUP BY 1, 2, 3) WHERE last = 'GRANT'),
allp AS (
  SELECT principal, object_name, privilege, true AS direct FROM direct
  UNION ALL
  SELECT c.member, d.object_name, d.privilege, false FROM closure c JOIN direct d ON c.role = d.principal)
SELECT principal, object_name, privilege, bool_or(direct) AS direct FROM allp GROUP BY 1, 2, 3
"""
)


def run_role_membership_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return role_membership_closure(Tables(spark, tables_dir).grant_statements)


def run_effective_privileges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return effective_privileges(Tables(spark, tables_dir).grant_statements)


#: Instants that the periodic review compares.
REVIEW_SINCE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
REVIEW_UNTIL = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def privilege_changes(statements: DataFrame, since: dt.datetime = REVIEW_SINCE, until: dt.datetime = REVIEW_UNTIL) -> DataFrame:
    """Privileges, inherited ones included, that a principal holds at only one of two instants."""
    key = ["principal", "object_name", "privilege"]
    held = [
        effective_privileges(statements.filter(F.col("issued_at") <= F.lit(at))).select(*key, F.lit(change).alias("change"))
        for at, change in ((since, "lost"), (until, "gained"))
    ]
    both = held[0].unionByName(held[1]).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.first("change").alias("change"))
    return both.filter(F.col("_n") == 1).drop("_n")


def redundant_direct_grants(statements: DataFrame) -> DataFrame:
    """Direct grants that at least one other role of the principal gives as well, with those roles."""
    direct = direct_privileges(statements)
    roles = role_membership_closure(statements).filter(F.col("member") != F.col("role"))
    inherited = roles.join(direct.withColumnRenamed("principal", "role"), "role").withColumnRenamed("member", "principal")
    return (
        direct.join(inherited, ["principal", "object_name", "privilege"])
        .groupBy("principal", "object_name", "privilege")
        .agg(F.array_sort(F.collect_set("role")).alias("via_roles"))
    )


REDUNDANT_DIRECT_GRANTS_SQL = (
    EFFECTIVE_PRIVILEGES_SQL.partition(",\nallp AS")[0]
    + """
SELECT d.principal, d.object_name, d.privilege, list_sort(list(DISTINCT c.role)) AS via_roles
FROM direct d JOIN closure c ON c.member = d.principal AND c.role <> d.principal
JOIN direct r ON r.principal = c.role AND r.object_name = d.object_name AND r.privilege = d.privilege
GROUP BY 1, 2, 3
"""
)


def run_privilege_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return privilege_changes(Tables(spark, tables_dir).grant_statements)


def run_redundant_direct_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redundant_direct_grants(Tables(spark, tables_dir).grant_statements)
