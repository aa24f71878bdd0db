"""View writes, privilege reviews, missing accounts and the trail of large transfers."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import access, changes
from tallyframe.sources.schemas import EMPLOYEES, GRANT_STATEMENTS, TRANSACTIONS
from tallyframe.sources.tables import Tables

from .oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_annual_review_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(changes.run_annual_staff_review(spark, folder), folder, changes.ANNUAL_STAFF_REVIEW_SQL)
    t = Tables(spark, folder)
    tables = changes.annual_staff_review(t.employees, t.departments, t.projects)
    sizes = {name: table.count() for name, table in tables.items()}
    assert sizes["employees"] + sizes["deleted_employees"] + sizes["archived"] == t.employees.count()
    assert sizes["departments"] + sizes["deleted_departments"] == t.departments.count()
    assert sizes["projects"] + sizes["deleted_projects"] == t.projects.count()


def _serial_view_writes(employees, writes):
    """One write after another, as a plain loop."""
    dept = {e.emp_id: e.dept_id for e in employees}
    rows = {e.emp_id: (e.first_name, e.last_name, e.dept_id, e.salary, e.status) for e in employees}
    reasons = {}
    for w in sorted({w.write_id: w for w in writes}.values(), key=lambda w: (w.submitted_at, w.write_id)):
        fits = w.dept_id is not None and w.dept_id == w.view_dept_id
        if w.kind not in ("INSERT", "UPDATE"):
            reason = "unknown_kind"
        elif w.kind == "INSERT" and w.emp_id is None:
            reason = "null_key"
        elif w.kind == "INSERT" and w.emp_id in dept:
            reason = "duplicate_key"
        elif w.kind == "UPDATE" and (w.view_dept_id is None or dept.get(w.emp_id) != w.view_dept_id):
            reason = "not_visible"
        else:
            reason = None if fits else "check_option"
        if reason is None:
            status = rows[w.emp_id][4] if w.emp_id in rows else "Active"
            dept[w.emp_id] = w.dept_id
            rows[w.emp_id] = (w.first_name, w.last_name, w.dept_id, w.salary, status)
        reasons[w.write_id] = reason
    return rows, reasons


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_department_view_writes_equal_serial_execution(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    table, outcome = changes.department_view_writes(t.employees, t.employee_view_writes)
    rows, reasons = _serial_view_writes(t.employees.collect(), t.employee_view_writes.collect())
    got = outcome.collect()
    assert {r.write_id: r.reason for r in got} == reasons and len(got) == len(reasons)
    assert all((r.outcome == "applied") == (r.reason is None) for r in got)
    after = table.collect()
    assert {e.emp_id: (e.first_name, e.last_name, e.dept_id, e.salary, e.status) for e in after} == rows and len(after) == len(rows)


def test_second_update_of_one_employee_is_rejected(spark):
    # Made-up employee, updated twice and inserted twice through one view.
    employees = spark.createDataFrame([(1, "A", "B", None, None, 7, Decimal("10.00"), None, None, "Active")], EMPLOYEES)
    updates = spark.createDataFrame([(5, 1, Decimal("20.00")), (6, 1, Decimal("30.00"))], "write_id long, emp_id long, salary decimal(10,2)")
    inserts = spark.createDataFrame([(8, 2, 7), (9, 2, 7)], "write_id long, emp_id long, dept_id long")
    table, outcome = changes.view_check_option_writes(employees, F.col("dept_id") == 7, inserts, updates)
    assert sorted((r.emp_id, r.salary) for r in table.collect()) == [(1, Decimal("20.00")), (2, Decimal("40000.00"))]
    assert {r.write_id: r.reason for r in outcome.collect()} == {5: None, 6: "row already updated", 8: None, 9: "duplicate key"}


def test_privilege_changes(spark):
    # Made-up statements: a role gains a privilege that its member inherits, and another is revoked.
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [
        (1, day(1), "GRANT", None, None, "Clerks", "ann"),
        (2, day(1), "GRANT", "SELECT", "loans", None, "ann"),
        (3, day(5), "GRANT", "select", "Books", None, "clerks"),
        (4, day(6), "REVOKE", "ALL", "loans", None, "Ann"),
    ]
    log = spark.createDataFrame(rows, GRANT_STATEMENTS)
    want = {("ann", "books", "SELECT", "gained"), ("clerks", "books", "SELECT", "gained"), ("ann", "loans", "SELECT", "lost")}
    got = access.privilege_changes(log, day(2), day(9)).collect()
    assert {tuple(r) for r in got} == want and len(got) == 3
    back = {tuple(r) for r in access.privilege_changes(log, day(9), day(2)).collect()}
    assert back == {(*r[:3], "lost" if r[3] == "gained" else "gained") for r in want}
