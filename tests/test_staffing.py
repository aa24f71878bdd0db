"""Staffing reports against their reference SQL, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from tallyframe.plans import staffing as S
from tests.oracle import assert_same

CASES = [
    (S.run_employee_tenure_years, S.EMPLOYEE_TENURE_YEARS_SQL),
    (S.run_hires_by_year, S.HIRES_BY_YEAR_SQL),
    (S.run_department_salary_extract, S.DEPARTMENT_SALARY_EXTRACT_SQL),
    (S.run_avg_salary_by_department, S.AVG_SALARY_BY_DEPARTMENT_SQL),
    (S.run_departments_with_multiple_employees, S.DEPARTMENTS_WITH_MULTIPLE_EMPLOYEES_SQL),
    (S.run_payroll_extremes, S.PAYROLL_EXTREMES_SQL),
    (S.run_department_profile, S.DEPARTMENT_PROFILE_SQL),
    (S.run_high_paid_or_recent_union, S.HIGH_PAID_OR_RECENT_UNION_SQL),
    (S.run_employees_above_any_in_department, S.EMPLOYEES_ABOVE_ANY_IN_DEPARTMENT_SQL),
    (S.run_management_chain_depth, S.MANAGEMENT_CHAIN_DEPTH_SQL),
    (S.run_project_total_hours, S.PROJECT_TOTAL_HOURS_SQL),
    (S.run_projects_over_hours, S.PROJECTS_OVER_HOURS_SQL),
    (S.run_salary_rank_in_department, S.SALARY_RANK_IN_DEPARTMENT_SQL),
    (S.run_employees_without_assignments, S.EMPLOYEES_WITHOUT_ASSIGNMENTS_SQL),
    (S.run_employees_on_active_projects, S.EMPLOYEES_ON_ACTIVE_PROJECTS_SQL),
    (S.run_employee_details, S.EMPLOYEE_DETAILS_SQL),
    (S.run_dept_statistics, S.DEPT_STATISTICS_SQL),
    (S.run_project_overview, S.PROJECT_OVERVIEW_SQL),
    (S.run_high_earners, S.HIGH_EARNERS_SQL),
    (S.run_dept_dashboard, S.DEPT_DASHBOARD_SQL),
    (S.run_dept_summary, S.DEPT_SUMMARY_SQL),
    (S.run_high_budget_projects, S.HIGH_BUDGET_PROJECTS_SQL),
    (S.run_employee_manager, S.EMPLOYEE_MANAGER_SQL),
    (S.run_org_orphans_reconcile, S.ORG_ORPHANS_RECONCILE_SQL),
    (S.run_building_staff_directory, S.BUILDING_STAFF_DIRECTORY_SQL),
    (S.run_working_managers, S.WORKING_MANAGERS_SQL),
    (S.run_projects_of_unknown_departments, S.PROJECTS_OF_UNKNOWN_DEPARTMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)
