"""Staffing table changes: raises, reclassifications, deletes, archives and inserts.

Each job computes the change as a transformation of the current snapshot,
publishes the changed tables as one new version (readers keep the previous
one until the commit), and returns the rows a ``RETURNING`` clause would.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.scalar import one_per_key
from tallyframe.operators.cascade import Reference, deletable, reference_links
from tallyframe.operators.changes import (
    Change,
    add_column,
    delete_where,
    insert_if_absent,
    split_by_predicate,
    update_where,
    with_defaults,
)
from tallyframe.plans.staffing import first_department, salary_band_of
from tallyframe.session import reliable_checkpoint
from tallyframe.sources.schemas import EMPLOYEES
from tallyframe.sources.tables import Tables
from tallyframe.sources.versioned import VersionedTables, fresh_root, job_tables

# Declared defaults of the employees table.
EMPLOYEE_DEFAULTS = {"salary": Decimal("40000.00"), "status": "Active"}


def _param(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


def _publish(spark: SparkSession, job: str, tables: dict[str, DataFrame], root: str | None = None) -> VersionedTables:
    store = job_tables(spark, job, root)
    store.publish(tables)
    return store


# ---------------------------------------------------------------------------
# Updates


def salary_raise(employees: DataFrame, d, factor=Decimal("1.10")) -> Change:
    factor_col = F.lit(Decimal(str(factor)))
    return update_where(employees, F.col("dept_id") == _param(d), {"salary": F.col("salary") * factor_col})


def run_salary_raise_returning(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    change = salary_raise(t.employees, first_department(t.departments))
    _publish(spark, "salary_raise_returning", {"employees": change.table})
    return change.changed.select("emp_id", F.col("salary").alias("old_salary"), F.col("new_salary"))


SALARY_RAISE_RETURNING_SQL = """
SELECT emp_id, salary AS old_salary, CAST(round(salary * 1.10, 2) AS DECIMAL(10,2)) AS new_salary
FROM employees WHERE dept_id = (SELECT min(dept_id) FROM departments)
"""


def senior_status(employees: DataFrame, salary_level=60000, hired_before: dt.date = dt.date(2020, 1, 1)) -> Change:
    pred = (F.col("salary") > salary_level) & (F.col("hire_date") < F.lit(hired_before))
    return update_where(employees, pred, {"status": F.lit("Senior")})


def run_senior_status_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    change = senior_status(Tables(spark, tables_dir).employees)
    store = _publish(spark, "senior_status_update", {"employees": change.table})
    return store.read("employees").select("emp_id", "salary", "hire_date", "status")


SENIOR_STATUS_UPDATE_SQL = """
SELECT emp_id, salary, hire_date,
       CASE WHEN salary > 60000 AND hire_date < DATE '2020-01-01' THEN 'Senior' ELSE status END AS status
FROM employees
"""


def salary_band_reclassification(employees: DataFrame) -> DataFrame:
    """Employees with a new ``salary_band`` column."""
    return add_column(employees, "salary_band", salary_band_of(F.col("salary")), T.StringType())


def run_salary_band_reclassification(spark: SparkSession, tables_dir: str) -> DataFrame:
    banded = salary_band_reclassification(Tables(spark, tables_dir).employees)
    store = _publish(spark, "salary_band_reclassification", {"employees": banded})
    return store.read("employees").select("emp_id", "salary", "salary_band")


SALARY_BAND_RECLASSIFICATION_SQL = """
SELECT emp_id, salary,
       CASE WHEN salary > 80000 THEN 'Management' WHEN salary BETWEEN 50000 AND 80000 THEN 'Senior'
            ELSE 'Junior' END AS salary_band
FROM employees
"""


def department_budget_from_salaries(departments: DataFrame, employees: DataFrame) -> Change:
    """Budget := 1.2 x mean salary of the department's employees (NULL when none)."""
    mean = employees.filter(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        (F.sum("salary") / F.count("salary")).alias("_mean")
    )
    joined = departments.join(mean, "dept_id", "left")
    change = update_where(joined, F.lit(True), {"budget": F.col("_mean") * F.lit(Decimal("1.2"))})
    return Change(change.table.drop("_mean"), change.changed)


def run_department_budget_from_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    change = department_budget_from_salaries(t.departments, t.employees)
    store = _publish(spark, "department_budget_from_salaries", {"departments": change.table})
    return store.read("departments").select("dept_id", "dept_name", "budget")


DEPARTMENT_BUDGET_FROM_SALARIES_SQL = """
WITH m AS (SELECT dept_id, sum(salary) AS s, count(salary) AS n FROM employees GROUP BY 1)
SELECT d.dept_id, d.dept_name,
       CAST(CASE WHEN m.n > 0 THEN round(CAST(m.s AS DECIMAL(38,10)) * 12 / (10 * m.n), 2) END
            AS DECIMAL(12,2)) AS budget
FROM departments d LEFT JOIN m ON d.dept_id = m.dept_id
"""


def raise_by_department_budget(employees: DataFrame, departments: DataFrame) -> Change:
    """10% raise where the department's budget exceeds 100,000, else 5%; unmatched unchanged."""
    depts = departments.select("dept_id", F.col("budget").alias("_budget"), F.lit(True).alias("_matched"))
    joined = employees.join(depts, "dept_id", "left")
    factor = F.when(F.col("_budget") > 100000, F.lit(Decimal("1.10"))).otherwise(F.lit(Decimal("1.05")))
    change = update_where(joined, F.col("_matched"), {"salary": F.col("salary") * factor})
    return Change(change.table.select(*employees.columns, F.col("_matched")), change.changed)


def run_raise_by_department_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    change = raise_by_department_budget(t.employees, t.departments)
    new = change.table
    store = _publish(spark, "raise_by_department_budget", {"employees": new.drop("_matched")})
    changed_ids = change.changed.select("emp_id", F.lit(True).alias("changed"))
    return store.read("employees").join(changed_ids, "emp_id", "left").select(
        "emp_id", "salary", F.coalesce("changed", F.lit(False)).alias("changed")
    )


RAISE_BY_DEPARTMENT_BUDGET_SQL = """
SELECT e.emp_id,
       CASE WHEN d.dept_id IS NULL THEN e.salary
            ELSE CAST(round(e.salary * CASE WHEN d.budget > 100000 THEN 1.10 ELSE 1.05 END, 2) AS DECIMAL(10,2))
       END AS salary,
       d.dept_id IS NOT NULL AS changed
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
"""


def extend_busy_project_end_dates(projects: DataFrame, employees: DataFrame, days: int = 30) -> Change:
    """Push back end dates of projects over 50,000 whose department has more than 3 employees."""
    heads = employees.filter(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(F.count(F.lit(1)).alias("_heads"))
    joined = projects.join(heads, "dept_id", "left")
    pred = (F.col("budget") > 50000) & (F.coalesce(F.col("_heads"), F.lit(0)) > 3)
    change = update_where(joined, pred, {"end_date": F.date_add(F.col("end_date"), days)})
    return Change(change.table.select(*projects.columns), change.changed)


def run_extend_busy_project_end_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    change = extend_busy_project_end_dates(t.projects, t.employees)
    _publish(spark, "extend_busy_project_end_dates", {"projects": change.table})
    return change.changed.filter(F.col("end_date").isNotNull()).select(
        "project_id", F.col("end_date").alias("old_end_date"), F.col("new_end_date")
    )


EXTEND_BUSY_PROJECT_END_DATES_SQL = """
WITH h AS (SELECT dept_id, count(*) AS n FROM employees WHERE dept_id IS NOT NULL GROUP BY 1)
SELECT p.project_id, p.end_date AS old_end_date, CAST(p.end_date + INTERVAL 30 DAY AS DATE) AS new_end_date
FROM projects p LEFT JOIN h ON p.dept_id = h.dept_id
WHERE p.budget > 50000 AND coalesce(h.n, 0) > 3 AND p.end_date IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Deletes, archives and inserts


def delete_unreferenced_departments(departments: DataFrame, employees: DataFrame) -> Change:
    used = employees.filter(F.col("dept_id").isNotNull()).select("dept_id").distinct()
    doomed = departments.join(used, "dept_id", "left_anti")
    remaining = departments.join(used, "dept_id", "left_semi")
    return Change(remaining, doomed)


def run_delete_unreferenced_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    change = delete_unreferenced_departments(t.departments, t.employees)
    _publish(spark, "delete_unreferenced_departments", {"departments": change.table})
    return change.changed.select("dept_id", "dept_name", "location", "budget")


DELETE_UNREFERENCED_DEPARTMENTS_SQL = """
SELECT dept_id, dept_name, location, budget FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.dept_id = d.dept_id)
"""


def archive_inactive_employees(employees: DataFrame) -> Change:
    """Rows moving to the archive (status exactly 'Inactive') and the employees left."""
    return delete_where(employees, F.col("status") == "Inactive")


def run_archive_inactive_employees(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Moves the rows: archive and employees are published in one commit.

    With a ``root`` a later run goes on from the employees published there, so
    nobody is archived twice.
    """
    store = job_tables(spark, "archive_inactive_employees", root or fresh_root(spark))
    employees = store.read("employees") if store.exists("employees") else Tables(spark, tables_dir).employees
    change = archive_inactive_employees(employees)
    store.publish({"employees": change.table}, appends={"employees_archive": change.changed})
    return change.changed


ARCHIVE_INACTIVE_EMPLOYEES_SQL = """
SELECT * FROM employees WHERE status = 'Inactive'
"""


def purge_finished_projects(projects: DataFrame, before: dt.date = dt.date(2023, 1, 1)) -> Change:
    return delete_where(projects, F.col("end_date") < F.lit(before))


def run_purge_finished_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    change = purge_finished_projects(Tables(spark, tables_dir).projects)
    _publish(spark, "purge_finished_projects", {"projects": change.table})
    return change.changed.select("project_id", "project_name", "dept_id", "budget", "start_date", "end_date", "status")


PURGE_FINISHED_PROJECTS_SQL = """
SELECT project_id, project_name, dept_id, budget, start_date, end_date, status FROM projects
WHERE end_date < DATE '2023-01-01'
"""


def delete_incomplete_employees(employees: DataFrame) -> Change:
    return delete_where(employees, F.col("salary").isNull() | F.col("dept_id").isNull())


def run_delete_incomplete_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    change = delete_incomplete_employees(Tables(spark, tables_dir).employees)
    _publish(spark, "delete_incomplete_employees", {"employees": change.table})
    return change.changed.select("emp_id", "dept_id", "salary")


DELETE_INCOMPLETE_EMPLOYEES_SQL = """
SELECT emp_id, dept_id, salary FROM employees WHERE salary IS NULL OR dept_id IS NULL
"""


NEW_EMPLOYEE = ("Aruzhan", "Sadykova")


def insert_employee_if_absent(employees: DataFrame, first: str, last: str, d) -> Change:
    """Add one employee by name unless that exact name exists; new id = largest + 1."""
    spark = employees.sparkSession
    candidate = spark.createDataFrame([(first, last)], "first_name string, last_name string")
    next_id = employees.agg(F.max("emp_id")).scalar() + F.lit(1)
    rows = with_defaults(
        candidate.select(
            next_id.cast("long").alias("emp_id"), "first_name", "last_name", _param(d).cast("long").alias("dept_id")
        ),
        EMPLOYEES,
        {k: F.lit(v) for k, v in EMPLOYEE_DEFAULTS.items()},
    )
    return insert_if_absent(employees, rows, ["first_name", "last_name"])


def run_insert_employee_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    change = insert_employee_if_absent(t.employees, *NEW_EMPLOYEE, first_department(t.departments))
    _publish(spark, "insert_employee_if_absent", {"employees": change.table})
    return change.changed.select("emp_id", "first_name", "last_name", "dept_id", "salary", "status")


INSERT_EMPLOYEE_IF_ABSENT_SQL = """
SELECT (SELECT max(emp_id) FROM employees) + 1 AS emp_id, 'Aruzhan' AS first_name, 'Sadykova' AS last_name,
       (SELECT min(dept_id) FROM departments) AS dept_id, CAST(40000.00 AS DECIMAL(10,2)) AS salary,
       'Active' AS status
WHERE NOT EXISTS (SELECT 1 FROM employees WHERE first_name = 'Aruzhan' AND last_name = 'Sadykova')
"""


# ---------------------------------------------------------------------------
# Writes through a filtered view


def _first_write_of_each(writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The writes with the smallest ``write_id`` of their ``emp_id``, and the others."""
    first = writes.groupBy("emp_id").agg(F.min("write_id").alias("write_id")).select("write_id")
    return writes.join(first, "write_id", "left_semi"), writes.join(first, "write_id", "left_anti")


def view_check_option_writes(
    employees: DataFrame, view_pred: Column, inserts: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply inserts and updates written through a view ``WITH CHECK OPTION``.

    The view shows the employees where ``view_pred`` holds.  ``updates`` carry
    a ``write_id``, the ``emp_id`` of the target row and new values for the
    columns they set (NULL sets NULL); they reach only rows the view shows.
    Of several acceptable updates of a row the one with the smallest
    ``write_id`` is applied, and of several inserts of one ``emp_id`` likewise.  ``inserts`` carry a ``write_id`` and some
    columns; the others take the table's defaults.  A written row the view
    would not show -- a NULL predicate included -- is rejected, as CHECK
    OPTION requires; an insert reusing an existing ``emp_id`` is rejected too.

    Returns (new employees table, outcome per write with columns write_id,
    kind, emp_id, outcome, reason).
    """
    set_cols = [c for c in updates.columns if c not in ("write_id", "emp_id")]
    visible = F.coalesce(view_pred, F.lit(False))
    shown = employees.filter(visible).select("emp_id", F.lit(True).alias("_shown"))
    targets = updates.select("write_id", "emp_id", *[F.col(c).alias(f"_set_{c}") for c in set_cols]).join(
        shown, "emp_id", "left"
    )
    types = {f.name: f.dataType for f in employees.schema.fields}
    image = targets.filter(F.col("_shown")).join(employees, "emp_id").select(
        "write_id",
        *[
            F.col(f"_set_{c}").cast(types[c]).alias(c) if c in set_cols else F.col(c)
            for c in employees.columns
        ],
    )
    upd_ok, upd_bad = split_by_predicate(image, view_pred)
    hidden = targets.filter(F.col("_shown").isNull())

    defaults = {k: F.lit(v) for k, v in EMPLOYEE_DEFAULTS.items()}
    with_write_id = T.StructType([*EMPLOYEES.fields, T.StructField("write_id", T.LongType(), True)])
    shaped = with_defaults(inserts, with_write_id, defaults)
    ins_ok, ins_bad = split_by_predicate(shaped, view_pred)
    ins_dup = ins_ok.join(employees.select("emp_id"), "emp_id", "left_semi")
    ins_ok = ins_ok.join(employees.select("emp_id"), "emp_id", "left_anti")

    upd_ok, upd_again = _first_write_of_each(upd_ok)
    ins_ok, ins_again = _first_write_of_each(ins_ok)

    replaced = employees.join(upd_ok.select("emp_id"), "emp_id", "left_anti").unionByName(upd_ok.drop("write_id"))
    table = replaced.unionByName(ins_ok.drop("write_id"))

    def report(df: DataFrame, kind: str, outcome: str, reason: str | None) -> DataFrame:
        return df.select(
            "write_id",
            F.lit(kind).alias("kind"),
            "emp_id",
            F.lit(outcome).alias("outcome"),
            F.lit(reason).cast("string").alias("reason"),
        )

    outcomes = [
        report(upd_ok, "update", "applied", None),
        report(upd_bad, "update", "rejected", "check option"),
        report(upd_again, "update", "rejected", "row already updated"),
        report(ins_again, "insert", "rejected", "duplicate key"),
        report(hidden, "update", "rejected", "row not in view"),
        report(ins_ok, "insert", "applied", None),
        report(ins_bad, "insert", "rejected", "check option"),
        report(ins_dup, "insert", "rejected", "duplicate key"),
    ]
    result = outcomes[0]
    for part in outcomes[1:]:
        result = result.unionByName(part)
    return table, result


def apply_view_writes(
    spark: SparkSession,
    employees: DataFrame,
    view_pred: Column,
    inserts: DataFrame,
    updates: DataFrame,
    root: str | None = None,
) -> DataFrame:
    """Run ``view_check_option_writes`` and publish the new employees table."""
    table, outcome = view_check_option_writes(employees, view_pred, inserts, updates)
    store = job_tables(spark, "view_check_option_writes", root)
    store.publish({"employees": table, "write_outcomes": outcome})
    return store.read("write_outcomes")


def department_view_writes(employees: DataFrame, writes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply queued writes, each sent through a view of one department, in (submitted_at, write_id) order.

    An applied write leaves an employee in the view's department, and an update
    reaches only employees who are in it.  So nobody's department changes once
    they exist, and an employee is either in the table or comes into being with
    the first insert that passes the check.  That settles every write by joins.

    Returns (new employees table, one row per write with outcome and reason).
    """
    writes = one_per_key(writes, "write_id").withColumn("_at", F.struct("submitted_at", "write_id"))
    fits = F.coalesce(F.col("dept_id") == F.col("view_dept_id"), F.lit(False))
    held = employees.select("emp_id", F.lit(True).alias("_held"), F.col("dept_id").alias("_held_dept"))
    entered = (
        writes.filter((F.col("kind") == "INSERT") & F.col("emp_id").isNotNull() & fits)
        .groupBy("emp_id")
        .agg(F.min("_at").alias("_entered"), F.min_by("dept_id", "_at").alias("_entered_dept"))
    )
    held_before = F.col("_held").isNotNull()
    exists = held_before | F.coalesce(F.col("_entered") < F.col("_at"), F.lit(False))
    dept = F.when(held_before, F.col("_held_dept")).otherwise(F.col("_entered_dept"))
    insert, update = F.col("kind") == "INSERT", F.col("kind") == "UPDATE"
    reason = (
        F.when(~F.coalesce(insert | update, F.lit(False)), "unknown_kind")
        .when(insert & F.col("emp_id").isNull(), "null_key")
        .when(insert & exists, "duplicate_key")
        .when(update & ~(exists & F.coalesce(dept == F.col("view_dept_id"), F.lit(False))), "not_visible")
        .when(~fits, "check_option")
    )
    judged = writes.join(held, "emp_id", "left").join(entered, "emp_id", "left").withColumn("reason", reason)
    judged = reliable_checkpoint(judged.drop("_held", "_held_dept", "_entered", "_entered_dept"))

    written = ["first_name", "last_name", "dept_id", "salary"]
    last = (
        judged.filter(F.col("reason").isNull())
        .groupBy("emp_id")
        .agg(F.max_by(F.struct(*written), "_at").alias("_new"))
    )
    status = F.when(F.col("_held").isNull(), F.lit(EMPLOYEE_DEFAULTS["status"])).otherwise(F.col("status"))
    replaced = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in written} | {"status": status}
    table = (
        employees.withColumn("_held", F.lit(True))
        .join(last, "emp_id", "full")
        .select(*[replaced.get(c, F.col(c)).alias(c) for c in employees.columns])
    )
    outcome = F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("outcome")
    return table, judged.select("write_id", "kind", outcome, "reason")


def run_department_view_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the employees with all applied writes as one version and returns the outcomes."""
    t = Tables(spark, tables_dir)
    table, outcome = department_view_writes(t.employees, t.employee_view_writes)
    store = job_tables(spark, "department_view_writes", fresh_root(spark))
    store.publish({"employees": table, "write_outcomes": outcome})
    return store.read("write_outcomes")


# ---------------------------------------------------------------------------
# Yearly review


def annual_staff_review(employees: DataFrame, departments: DataFrame, projects: DataFrame) -> dict[str, DataFrame]:
    """The yearly changes, each on the tables that the one before left.

    Returns the remaining ``employees``, ``departments`` and ``projects``, the
    rows deleted from each (``deleted_...``), and the ``archived`` employees.
    """
    staff = senior_status(employees).table
    budgets = department_budget_from_salaries(departments, staff).table
    kept_departments = delete_unreferenced_departments(reliable_checkpoint(budgets), staff)
    kept_projects = purge_finished_projects(projects)
    complete = delete_incomplete_employees(staff)
    raised = raise_by_department_budget(complete.table, kept_departments.table).table
    active = archive_inactive_employees(reliable_checkpoint(raised.select(employees.columns)))
    return {
        "employees": active.table,
        "departments": kept_departments.table.select(departments.columns),
        "projects": extend_busy_project_end_dates(kept_projects.table, active.table).table,
        "deleted_employees": complete.changed,
        "deleted_departments": kept_departments.changed.select(departments.columns),
        "deleted_projects": kept_projects.changed,
        "archived": active.changed,
    }


def staff_with_departments(employees: DataFrame, departments: DataFrame, projects: DataFrame) -> DataFrame:
    """Employees with the budget and the open and latest projects of their department."""
    of_department = projects.groupBy("dept_id").agg(F.count_if(F.col("end_date").isNull()).alias("_open"), F.max("end_date").alias("last_project_end"))
    return (
        employees.join(departments.select("dept_id", F.col("budget").alias("dept_budget")), "dept_id", "left")
        .join(of_department, "dept_id", "left")
        .select("emp_id", "dept_id", "salary", "status", "dept_budget", F.coalesce("_open", F.lit(0)).cast("long").alias("open_projects"), "last_project_end")
    )


ANNUAL_STAFF_REVIEW_SQL = """
WITH staff AS (
  SELECT emp_id, dept_id, salary,
         CASE WHEN salary > 60000 AND hire_date < DATE '2020-01-01' THEN 'Senior' ELSE status END AS status
  FROM employees),
means AS (SELECT dept_id, sum(salary) AS s, count(salary) AS n FROM staff WHERE dept_id IS NOT NULL GROUP BY 1),
budgets AS (
  SELECT dept_id, CAST(CASE WHEN n > 0 THEN round(CAST(s AS DECIMAL(38,10)) * 12 / (10 * n), 2) END AS DECIMAL(12,2)) AS budget
  FROM departments JOIN means USING (dept_id)),
remaining AS (
  SELECT e.emp_id, e.dept_id, e.status, b.budget,
         CASE WHEN b.dept_id IS NULL THEN e.salary
              ELSE CAST(round(e.salary * CASE WHEN b.budget > 100000 THEN 1.10 ELSE 1.05 END, 2) AS DECIMAL(10,2)) END AS salary
  FROM staff e LEFT JOIN budgets b ON e.dept_id = b.dept_id
  WHERE e.salary IS NOT NULL AND e.dept_id IS NOT NULL AND e.status IS DISTINCT FROM 'Inactive'),
heads AS (SELECT dept_id, count(*) AS n FROM remaining GROUP BY 1),
work AS (
  SELECT p.dept_id, count(*) FILTER (end_date IS NULL) AS open_projects,
         max(CASE WHEN p.budget > 50000 AND h.n > 3 THEN CAST(end_date + INTERVAL 30 DAY AS DATE) ELSE end_date END) AS last_project_end
  FROM projects p LEFT JOIN heads h ON p.dept_id = h.dept_id
  WHERE end_date IS NULL OR end_date >= DATE '2023-01-01' GROUP BY 1)
SELECT r.emp_id, r.dept_id, r.salary, r.status, r.budget AS dept_budget,
       coalesce(w.open_projects, 0) AS open_projects, w.last_project_end
FROM remaining r LEFT JOIN work w ON r.dept_id = w.dept_id
"""


def run_annual_staff_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes all changed tables, deleted rows and the archive in one commit; returns the remaining staff."""
    t = Tables(spark, tables_dir)
    tables = annual_staff_review(t.employees, t.departments, t.projects)
    archived = tables.pop("archived")
    store = job_tables(spark, "annual_staff_review", fresh_root(spark))
    store.publish(tables, appends={"employees_archive": archived})
    return staff_with_departments(*map(store.read, ("employees", "departments", "projects")))


# ---------------------------------------------------------------------------
# Deletes over several levels of references

#: Assignments go with their employee; reports and departments keep their manager.
STAFF_REFERENCES = [
    Reference("assignments", "emp_id", "employees", cascades=True),
    Reference("employees", "manager_id", "employees", cascades=False),
    Reference("departments", "manager_id", "employees", cascades=False),
]


def inactive_staff_purge(employees: DataFrame, departments: DataFrame, assignments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete inactive employees with their assignments, except those that someone or something remaining needs.

    A manager can go if all their reports go, too, down the whole chain.
    Returns the outcome per inactive employee, and the remaining employees and assignments.
    """
    tables = {"employees": employees, "departments": departments, "assignments": assignments}
    keys = {"employees": "emp_id", "departments": "dept_id", "assignments": "assignment_id"}
    inactive = employees.filter("status = 'Inactive'").select("emp_id")
    gone = deletable(inactive.select(F.lit("employees").alias("table"), F.col("emp_id").alias("id")), reference_links(tables, keys, STAFF_REFERENCES))
    left = {name: tables[name].join(gone.filter(F.col("table") == name).select(F.col("id").alias(keys[name])), keys[name], "left_anti").select(tables[name].columns) for name in ("employees", "assignments")}
    # A row that names itself as manager does not hold itself.
    named = lambda df, name: df.filter("manager_id is not null").groupBy(F.col("manager_id").alias("emp_id")).agg(F.count(F.lit(1)).alias(name))
    held = left["employees"].select("emp_id", F.lit(True).alias("_held"))
    outcome = (
        inactive.join(held, "emp_id", "left")
        .join(named(left["employees"].filter("emp_id != manager_id"), "_reports"), "emp_id", "left")
        .join(named(departments, "_departments"), "emp_id", "left")
        .join(assignments.groupBy("emp_id").agg(F.count(F.lit(1)).alias("_assignments")), "emp_id", "left")
        .select(
            "emp_id",
            F.when(F.col("_held"), "restricted").otherwise("deleted").alias("outcome"),
            F.coalesce("_reports", F.lit(0)).cast("long").alias("staying_reports"),
            F.coalesce("_departments", F.lit(0)).cast("long").alias("managed_departments"),
            F.when(F.col("_held"), 0).otherwise(F.coalesce("_assignments", F.lit(0))).cast("long").alias("assignments_deleted"),
        )
    )
    return outcome, left["employees"], left["assignments"]


def run_inactive_staff_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the remaining employees and assignments with the outcome, together."""
    t = Tables(spark, tables_dir)
    outcome, employees, assignments = inactive_staff_purge(t.employees, t.departments, t.assignments)
    store = job_tables(spark, "inactive_staff_purge")
    store.publish({"outcome": outcome, "employees": employees, "assignments": assignments})
    return store.read("outcome")
