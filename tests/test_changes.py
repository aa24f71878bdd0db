"""Table-change jobs against their reference SQL, plus small hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.changes import assign, update_where, with_defaults
from tallyframe.plans import changes as C
from tallyframe.sources.schemas import EMPLOYEES
from tests.oracle import assert_same

CASES = [
    (C.run_salary_raise_returning, C.SALARY_RAISE_RETURNING_SQL),
    (C.run_senior_status_update, C.SENIOR_STATUS_UPDATE_SQL),
    (C.run_salary_band_reclassification, C.SALARY_BAND_RECLASSIFICATION_SQL),
    (C.run_department_budget_from_salaries, C.DEPARTMENT_BUDGET_FROM_SALARIES_SQL),
    (C.run_raise_by_department_budget, C.RAISE_BY_DEPARTMENT_BUDGET_SQL),
    (C.run_extend_busy_project_end_dates, C.EXTEND_BUSY_PROJECT_END_DATES_SQL),
    (C.run_delete_unreferenced_departments, C.DELETE_UNREFERENCED_DEPARTMENTS_SQL),
    (C.run_archive_inactive_employees, C.ARCHIVE_INACTIVE_EMPLOYEES_SQL),
    (C.run_purge_finished_projects, C.PURGE_FINISHED_PROJECTS_SQL),
    (C.run_delete_incomplete_employees, C.DELETE_INCOMPLETE_EMPLOYEES_SQL),
    (C.run_insert_employee_if_absent, C.INSERT_EMPLOYEE_IF_ABSENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def _employees(spark, rows):
    return spark.createDataFrame(rows, EMPLOYEES)


def _emp(emp_id, dept_id, salary, status="Active", first="A", last="B"):
    return (emp_id, first, last, None, None, dept_id, None if salary is None else Decimal(salary),
            dt.date(2020, 1, 1), None, status)


def test_assignment_rounds_instead_of_truncating(spark):
    df = spark.createDataFrame([(Decimal("2.5"),), (Decimal("-2.5"),)], "x decimal(5,1)")
    got = [r[0] for r in df.select(assign(F.col("x"), EMPLOYEES["emp_id"].dataType)).collect()]
    assert got == [3, -3]


def test_null_predicate_changes_nothing(spark):
    df = _employees(spark, [_emp(1, None, "100.00"), _emp(2, 7, "100.00")])
    change = update_where(df, F.col("dept_id") == 7, {"salary": F.col("salary") * 2})
    got = {r.emp_id: r.salary for r in change.table.collect()}
    assert got == {1: Decimal("100.00"), 2: Decimal("200.00")}
    assert [r.emp_id for r in change.changed.collect()] == [2]


def test_explicit_null_is_kept_and_absent_takes_default(spark):
    rows = spark.createDataFrame([(10, "X", "Y", None)], "emp_id long, first_name string, last_name string, salary decimal(10,2)")
    shaped = with_defaults(rows, EMPLOYEES, {"salary": F.lit(Decimal("40000.00")), "status": F.lit("Active")})
    r = shaped.collect()[0]
    assert r.salary is None and r.status == "Active"


def test_insert_if_absent_is_empty_when_name_exists(spark):
    df = _employees(spark, [_emp(1, 5, "1.00", first="Aruzhan", last="Sadykova")])
    change = C.insert_employee_if_absent(df, "Aruzhan", "Sadykova", 5)
    assert change.changed.count() == 0
    change = C.insert_employee_if_absent(df, "aruzhan", "Sadykova", 5)
    row = change.changed.collect()[0]
    assert (row.emp_id, row.salary, row.status) == (2, Decimal("40000.00"), "Active")


def test_view_check_option_rejects_rows_the_view_hides(spark):
    base = _employees(spark, [_emp(1, 101, "50000.00"), _emp(2, 102, "60000.00"), _emp(3, 101, "1.00")])
    view = F.col("dept_id") == 101
    updates = spark.createDataFrame(
        [(1, 1, 101, Decimal("52000.00")), (2, 3, 103, Decimal("1.00")), (3, 2, 101, Decimal("1.00"))],
        "write_id long, emp_id long, dept_id long, salary decimal(10,2)",
    )
    inserts = spark.createDataFrame(
        [(4, 6, "Bob", "Wilson", 103), (5, 7, "Alice", "Johnson", 101), (6, 8, "Null", "Dept", None)],
        "write_id long, emp_id long, first_name string, last_name string, dept_id long",
    )
    table, outcome = C.view_check_option_writes(base, view, inserts, updates)
    got = {r.write_id: (r.outcome, r.reason) for r in outcome.collect()}
    assert got == {
        1: ("applied", None),
        2: ("rejected", "check option"),
        3: ("rejected", "row not in view"),
        4: ("rejected", "check option"),
        5: ("applied", None),
        6: ("rejected", "check option"),
    }
    rows = {r.emp_id: (r.dept_id, r.salary, r.status) for r in table.collect()}
    assert rows == {
        1: (101, Decimal("52000.00"), "Active"),
        2: (102, Decimal("60000.00"), "Active"),
        3: (101, Decimal("1.00"), "Active"),
        7: (101, Decimal("40000.00"), "Active"),
    }
