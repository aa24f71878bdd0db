"""Staffing reports: employees, departments, projects and assignments.

Names are ``first_name || ' ' || last_name`` (NULL if either part is NULL).
Department-level figures that the original reports computed over an
employee x project fan-out (the dashboard and the stored summary) are
computed from per-department pre-aggregates with the same arithmetic, so the
results equal the fan-out's while no department's employees are ever paired
with its projects row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.scalar import completed_years, full_name, round_half_up
from tallyframe.operators.graph import chain_to_root
from tallyframe.operators.ordering import SortKey, grouped_rank
from tallyframe.operators.subqueries import not_in
from tallyframe.sources.tables import Tables
from tallyframe.sources.versioned import job_tables, require_unique

DEFAULT_TENURE_AS_OF = dt.date(2024, 12, 31)


def first_department(departments: DataFrame) -> Column:
    """Scalar subquery: the lowest department id (the default audience department)."""
    return departments.agg(F.min("dept_id")).scalar()


def _dept_param(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("long")


# ---------------------------------------------------------------------------
# Single-table reports


def employee_tenure_years(employees: DataFrame, as_of: dt.date = DEFAULT_TENURE_AS_OF) -> DataFrame:
    return employees.select(
        "emp_id", "hire_date", completed_years(F.lit(as_of), F.col("hire_date")).alias("tenure_years")
    )


EMPLOYEE_TENURE_YEARS_SQL = """
SELECT emp_id, hire_date,
  CAST(year(DATE '2024-12-31') - year(hire_date)
       - CASE WHEN month(DATE '2024-12-31') < month(hire_date)
                OR (month(DATE '2024-12-31') = month(hire_date) AND day(DATE '2024-12-31') < day(hire_date))
              THEN 1 ELSE 0 END AS INTEGER) AS tenure_years
FROM employees
"""


def run_employee_tenure_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_tenure_years(Tables(spark, tables_dir).employees)


def hires_by_year(employees: DataFrame) -> DataFrame:
    return employees.groupBy(F.year("hire_date").alias("hire_year")).agg(F.count(F.lit(1)).alias("hires"))


HIRES_BY_YEAR_SQL = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, count(*) AS hires FROM employees GROUP BY 1
"""


def run_hires_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hires_by_year(Tables(spark, tables_dir).employees)


def department_salary_extract(employees: DataFrame, d) -> DataFrame:
    """Row- and column-restricted extract for one department's audience."""
    return employees.filter(F.col("dept_id") == _dept_param(d)).select(
        "emp_id", full_name().alias("emp_name"), "salary"
    )


DEPARTMENT_SALARY_EXTRACT_SQL = """
SELECT emp_id, first_name || ' ' || last_name AS emp_name, salary FROM employees
WHERE dept_id = (SELECT min(dept_id) FROM departments)
"""


def run_department_salary_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return department_salary_extract(t.employees, first_department(t.departments))


def avg_salary_by_department(employees: DataFrame) -> DataFrame:
    return employees.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("employee_count"), F.avg("salary").cast("double").alias("avg_salary")
    )


AVG_SALARY_BY_DEPARTMENT_SQL = """
SELECT dept_id, count(*) AS employee_count, CAST(avg(salary) AS DOUBLE) AS avg_salary
FROM employees GROUP BY dept_id
"""


def run_avg_salary_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_salary_by_department(Tables(spark, tables_dir).employees)


def departments_with_multiple_employees(employees: DataFrame) -> DataFrame:
    return (
        employees.groupBy("dept_id")
        .agg(F.count(F.lit(1)).alias("num_employees"))
        .filter(F.col("num_employees") > 1)
    )


DEPARTMENTS_WITH_MULTIPLE_EMPLOYEES_SQL = """
SELECT dept_id, count(*) AS num_employees FROM employees GROUP BY dept_id HAVING count(*) > 1
"""


def run_departments_with_multiple_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return departments_with_multiple_employees(Tables(spark, tables_dir).employees)


def payroll_extremes(employees: DataFrame) -> DataFrame:
    return employees.agg(
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
        F.sum("salary").cast("decimal(20,2)").alias("total_payroll"),
    )


PAYROLL_EXTREMES_SQL = """
SELECT max(salary) AS max_salary, min(salary) AS min_salary,
       CAST(sum(salary) AS DECIMAL(20,2)) AS total_payroll FROM employees
"""


def run_payroll_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payroll_extremes(Tables(spark, tables_dir).employees)


def department_profile(employees: DataFrame) -> DataFrame:
    """Headcount, mean salary, alphabetically last name, and max/min salary extremes."""
    g = employees.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.avg("salary").cast("double").alias("avg_salary"),
        F.max(full_name()).alias("last_name_alphabetically"),
        F.max("salary").alias("_hi"),
        F.min("salary").alias("_lo"),
    )
    return g.select(
        "dept_id",
        "total_employees",
        "avg_salary",
        "last_name_alphabetically",
        F.greatest("_hi", "_lo").alias("greatest_value"),
        F.least("_hi", "_lo").alias("least_value"),
    )


DEPARTMENT_PROFILE_SQL = """
SELECT dept_id, count(*) AS total_employees, CAST(avg(salary) AS DOUBLE) AS avg_salary,
       max(first_name || ' ' || last_name) AS last_name_alphabetically,
       greatest(max(salary), min(salary)) AS greatest_value,
       least(max(salary), min(salary)) AS least_value
FROM employees GROUP BY dept_id
"""


def run_department_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_profile(Tables(spark, tables_dir).employees)


def salary_band_of(salary: Column) -> Column:
    """Management above 80,000; Senior from 50,000 to 80,000; else (and NULL) Junior."""
    return (
        F.when(salary > 80000, "Management").when(salary.between(50000, 80000), "Senior").otherwise("Junior")
    )


def salary_level_of(salary: Column) -> Column:
    """High above 60,000; Medium from 50,000 to 60,000; else (and NULL) Low."""
    return F.when(salary > 60000, "High").when(salary.between(50000, 60000), "Medium").otherwise("Low")


def high_paid_or_recent_union(
    employees: DataFrame, salary_level=65000, hired_after: dt.date = dt.date(2020, 1, 1)
) -> DataFrame:
    """Employees above a salary level or hired after a date, each once."""
    high = employees.filter(F.col("salary") > salary_level)
    recent = employees.filter(F.col("hire_date") > F.lit(hired_after))
    cols = ["emp_id", full_name().alias("full_name"), "salary"]
    return high.select(*cols).union(recent.select(*cols)).distinct()


HIGH_PAID_OR_RECENT_UNION_SQL = """
SELECT emp_id, first_name || ' ' || last_name AS full_name, salary FROM employees WHERE salary > 65000
UNION
SELECT emp_id, first_name || ' ' || last_name, salary FROM employees WHERE hire_date > DATE '2020-01-01'
"""


def run_high_paid_or_recent_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_paid_or_recent_union(Tables(spark, tables_dir).employees)


def employees_above_any_in_department(employees: DataFrame, d) -> DataFrame:
    """``salary > ANY (salaries of department d)``: above that department's lowest salary."""
    lowest = employees.filter(F.col("dept_id") == _dept_param(d)).agg(F.min("salary")).scalar()
    return employees.filter(F.col("salary") > lowest).select("emp_id", "dept_id", "salary")


EMPLOYEES_ABOVE_ANY_IN_DEPARTMENT_SQL = """
SELECT emp_id, dept_id, salary FROM employees
WHERE salary > (SELECT min(salary) FROM employees
                WHERE dept_id = (SELECT min(dept_id) FROM departments))
"""


def run_employees_above_any_in_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return employees_above_any_in_department(t.employees, first_department(t.departments))


def management_chain_depth(employees: DataFrame) -> DataFrame:
    """Managers above each employee and the top of the chain."""
    chains = chain_to_root(employees.select(F.col("emp_id").alias("id"), F.col("manager_id").alias("parent")))
    return chains.select(F.col("id").alias("emp_id"), "depth", F.col("top").alias("top_id"))


MANAGEMENT_CHAIN_DEPTH_SQL = """
WITH RECURSIVE nxt AS (
  SELECT e.emp_id AS id, m.emp_id AS parent FROM employees e LEFT JOIN employees m
  ON e.manager_id = m.emp_id),
walk(start, cur, depth, path, stopped) AS (
  SELECT id, id, 0, [id], false FROM nxt
  UNION ALL
  SELECT w.start,
         CASE WHEN n.parent IS NULL OR list_contains(w.path, n.parent) THEN w.cur ELSE n.parent END,
         CASE WHEN n.parent IS NULL OR list_contains(w.path, n.parent) THEN w.depth ELSE w.depth + 1 END,
         list_append(w.path, n.parent),
         n.parent IS NULL OR list_contains(w.path, n.parent)
  FROM walk w JOIN nxt n ON w.cur = n.id WHERE NOT w.stopped)
SELECT start AS emp_id, CAST(depth AS INTEGER) AS depth, cur AS top_id FROM walk WHERE stopped
"""


def run_management_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return management_chain_depth(Tables(spark, tables_dir).employees)


# ---------------------------------------------------------------------------
# Reports over joins


def project_total_hours(assignments: DataFrame, projects: DataFrame) -> DataFrame:
    per_project = assignments.groupBy("project_id").agg(F.sum("hours_worked").alias("_h"))
    return (
        per_project.join(projects.select("project_id", "project_name"), "project_id")
        .groupBy("project_name")
        .agg(F.sum("_h").cast("decimal(15,1)").alias("total_hours"))
    )


PROJECT_TOTAL_HOURS_SQL = """
SELECT p.project_name, CAST(sum(a.hours_worked) AS DECIMAL(15,1)) AS total_hours
FROM assignments a JOIN projects p ON a.project_id = p.project_id GROUP BY p.project_name
"""


def run_project_total_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return project_total_hours(t.assignments, t.projects)


def projects_over_hours(projects: DataFrame, assignments: DataFrame, min_hours=150) -> DataFrame:
    joined = assignments.join(projects.select("project_id", "project_name"), "project_id")
    return (
        joined.groupBy("project_name")
        .agg(
            F.sum("hours_worked").cast("decimal(15,1)").alias("total_hours"),
            F.count_distinct("emp_id").alias("num_employees"),
        )
        .filter(F.col("total_hours") > min_hours)
    )


PROJECTS_OVER_HOURS_SQL = """
SELECT p.project_name, CAST(sum(a.hours_worked) AS DECIMAL(15,1)) AS total_hours,
       count(DISTINCT a.emp_id) AS num_employees
FROM projects p JOIN assignments a ON p.project_id = a.project_id
GROUP BY p.project_name HAVING sum(a.hours_worked) > 150
"""


def run_projects_over_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return projects_over_hours(t.projects, t.assignments)


def salary_rank_in_department(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    """Salary rank (with gaps, NULL salaries first) within each department.

    One department holds a large share of the employees, so the rank comes
    from a global ordering instead of a per-department window.
    """
    hours = assignments.groupBy("emp_id").agg(F.avg(F.col("hours_worked").cast("double")).alias("avg_hours"))
    base = employees.select("emp_id", full_name().alias("full_name"), "dept_id", "salary").join(
        hours, "emp_id", "left"
    )
    ranked = grouped_rank(base, ["dept_id"], [SortKey("salary", ascending=False, nulls_first=True)], "rank_in_dept")
    return ranked.select("emp_id", "full_name", "dept_id", "avg_hours", "rank_in_dept")


SALARY_RANK_IN_DEPARTMENT_SQL = """
WITH h AS (SELECT emp_id, avg(CAST(hours_worked AS DOUBLE)) AS avg_hours FROM assignments GROUP BY 1)
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS full_name, e.dept_id, h.avg_hours,
       CAST(rank() OVER (PARTITION BY e.dept_id ORDER BY e.salary DESC NULLS FIRST) AS INTEGER) AS rank_in_dept
FROM employees e LEFT JOIN h ON e.emp_id = h.emp_id
"""


def run_salary_rank_in_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return salary_rank_in_department(t.employees, t.assignments)


def employees_without_assignments(employees: DataFrame, assignments: DataFrame) -> DataFrame:
    return employees.join(assignments.select("emp_id"), "emp_id", "left_anti").select(
        "emp_id", "first_name", "last_name", "dept_id", "salary", "hire_date"
    )


EMPLOYEES_WITHOUT_ASSIGNMENTS_SQL = """
SELECT emp_id, first_name, last_name, dept_id, salary, hire_date FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM assignments a WHERE a.emp_id = e.emp_id)
"""


def run_employees_without_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return employees_without_assignments(t.employees, t.assignments)


def employees_on_active_projects(employees: DataFrame, assignments: DataFrame, projects: DataFrame) -> DataFrame:
    active = projects.filter(F.col("status") == "Active").select("project_id")
    on_active = assignments.join(active, "project_id", "left_semi").select("emp_id")
    return employees.join(on_active, "emp_id", "left_semi").select(
        "emp_id", "first_name", "last_name", "dept_id", "salary"
    )


EMPLOYEES_ON_ACTIVE_PROJECTS_SQL = """
SELECT emp_id, first_name, last_name, dept_id, salary FROM employees e
WHERE EXISTS (SELECT 1 FROM assignments a JOIN projects p ON a.project_id = p.project_id
              WHERE a.emp_id = e.emp_id AND p.status = 'Active')
"""


def run_employees_on_active_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return employees_on_active_projects(t.employees, t.assignments, t.projects)


def employee_details(employees: DataFrame, departments: DataFrame) -> DataFrame:
    return employees.join(departments.select("dept_id", "dept_name", "location"), "dept_id").select(
        "emp_id",
        full_name().alias("emp_name"),
        "salary",
        "dept_name",
        "location",
        salary_level_of(F.col("salary")).alias("salary_level"),
    )


EMPLOYEE_DETAILS_SQL = """
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS emp_name, e.salary, d.dept_name, d.location,
  CASE WHEN e.salary > 60000 THEN 'High' WHEN e.salary BETWEEN 50000 AND 60000 THEN 'Medium'
       ELSE 'Low' END AS salary_level
FROM employees e JOIN departments d ON e.dept_id = d.dept_id
"""


def run_employee_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return employee_details(t.employees, t.departments)


def dept_statistics(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Per department name, keeping departments without employees (count 0)."""
    per_dept = employees.groupBy("dept_id").agg(
        F.count("emp_id").alias("_n"),
        F.sum("salary").alias("_s"),
        F.count("salary").alias("_ns"),
        F.max("salary").alias("_hi"),
        F.min("salary").alias("_lo"),
    )
    joined = departments.select("dept_id", "dept_name").join(per_dept, "dept_id", "left")
    g = joined.groupBy("dept_name").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("employee_count"),
        F.sum("_s").alias("_s"),
        F.sum("_ns").alias("_ns"),
        F.max("_hi").alias("max_salary"),
        F.min("_lo").alias("min_salary"),
    )
    return g.select(
        "dept_name",
        "employee_count",
        (F.col("_s").cast("double") / F.col("_ns").cast("double")).alias("avg_salary"),
        "max_salary",
        "min_salary",
    )


DEPT_STATISTICS_SQL = """
SELECT d.dept_name, count(e.emp_id) AS employee_count, CAST(avg(e.salary) AS DOUBLE) AS avg_salary,
       max(e.salary) AS max_salary, min(e.salary) AS min_salary
FROM departments d LEFT JOIN employees e ON d.dept_id = e.dept_id GROUP BY d.dept_name
"""


def run_dept_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dept_statistics(t.departments, t.employees)


def project_overview(projects: DataFrame, departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Projects with department, location and the department's headcount.

    Headcount per department is aggregated first; each project contributes
    its department's count instead of one joined row per employee.
    """
    heads = employees.filter(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = projects.select("project_name", "budget", "dept_id").join(
        departments.select("dept_id", "dept_name", "location"), "dept_id"
    ).join(heads, "dept_id")
    return joined.groupBy("project_name", "budget", "dept_name", "location").agg(
        F.sum("_n").cast("long").alias("headcount")
    )


PROJECT_OVERVIEW_SQL = """
SELECT p.project_name, p.budget, d.dept_name, d.location, count(*) AS headcount
FROM projects p JOIN departments d ON p.dept_id = d.dept_id JOIN employees e ON e.dept_id = d.dept_id
GROUP BY p.project_name, p.budget, d.dept_name, d.location
"""


def run_project_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return project_overview(t.projects, t.departments, t.employees)


def high_earners(employees: DataFrame, departments: DataFrame, threshold=55000) -> DataFrame:
    return (
        employees.filter(F.col("salary") > threshold)
        .join(departments.select("dept_id", "dept_name"), "dept_id")
        .select("emp_id", full_name().alias("emp_name"), "salary", "dept_name")
    )


HIGH_EARNERS_SQL = """
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS emp_name, e.salary, d.dept_name
FROM employees e JOIN departments d ON e.dept_id = d.dept_id WHERE e.salary > 55000
"""


def run_high_earners(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return high_earners(t.employees, t.departments)


def _dept_fanout_parts(departments: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Per department: employee and project aggregates of its fan-out rows."""
    emp = employees.filter(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        F.count("emp_id").alias("n_emp"),
        F.count_distinct("emp_id").alias("d_emp"),
        F.sum("salary").alias("s_sal"),
        F.count("salary").alias("n_sal"),
    )
    proj = projects.filter(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("n_proj"),
        F.count_distinct("project_id").alias("d_proj"),
        F.sum("budget").alias("s_budget"),
    )
    return (
        departments.select("dept_id", "dept_name", "location")
        .join(emp, "dept_id", "left")
        .join(proj, "dept_id", "left")
        .fillna(0, ["n_emp", "d_emp", "n_sal", "n_proj", "d_proj"])
    )


def dept_dashboard(departments: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Headcount over employee x project rows, rounded mean salary, budget and budget per head.

    Each employee row repeats once per project of the department (at least
    once), each project row once per employee (at least once); the sums and
    counts below are those of that fan-out.
    """
    p = _dept_fanout_parts(departments, employees, projects)
    proj_rep = F.greatest(F.col("n_proj"), F.lit(1))
    emp_rep = F.greatest(F.col("n_emp"), F.lit(1))
    count = (F.col("n_emp") * proj_rep).cast("long")
    total_budget = F.coalesce(F.col("s_budget") * emp_rep, F.lit(0)).cast("decimal(28,2)")
    avg_sal = F.when(F.col("n_sal") > 0, F.col("s_sal") / F.col("n_sal"))
    return p.select(
        "dept_id",
        "dept_name",
        "location",
        count.alias("employee_count"),
        round_half_up(avg_sal, 2, 16).alias("avg_salary"),
        total_budget.alias("total_project_budget"),
        F.when(count > 0, round_half_up(total_budget / count, 0, 28)).alias("budget_per_employee"),
    )


DEPT_DASHBOARD_SQL = """
WITH fan AS (
  SELECT d.dept_id, d.dept_name, d.location, e.emp_id, e.salary, p.budget
  FROM departments d LEFT JOIN employees e ON d.dept_id = e.dept_id
  LEFT JOIN projects p ON d.dept_id = p.dept_id)
SELECT dept_id, dept_name, location, count(emp_id) AS employee_count,
  CAST(round(avg(CAST(salary AS DECIMAL(38,10))), 2) AS DECIMAL(16,2)) AS avg_salary,
  CAST(coalesce(sum(budget), 0) AS DECIMAL(28,2)) AS total_project_budget,
  CAST(CASE WHEN count(emp_id) = 0 THEN NULL
       ELSE round(CAST(coalesce(sum(budget), 0) AS DECIMAL(38,10)) / count(emp_id), 0) END
       AS DECIMAL(28,0)) AS budget_per_employee
FROM fan GROUP BY dept_id, dept_name, location
"""


def run_dept_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dept_dashboard(t.departments, t.employees, t.projects)


def dept_summary(departments: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct employees and projects with fan-out salary and budget totals, zero-filled."""
    p = _dept_fanout_parts(departments, employees, projects)
    proj_rep = F.greatest(F.col("n_proj"), F.lit(1))
    emp_rep = F.greatest(F.col("n_emp"), F.lit(1))
    return p.select(
        "dept_id",
        "dept_name",
        F.col("d_emp").cast("long").alias("total_employees"),
        F.coalesce(F.col("s_sal") * proj_rep, F.lit(0)).cast("decimal(28,2)").alias("total_salaries"),
        F.col("d_proj").cast("long").alias("total_projects"),
        F.coalesce(F.col("s_budget") * emp_rep, F.lit(0)).cast("decimal(28,2)").alias("total_project_budget"),
    )


DEPT_SUMMARY_SQL = """
SELECT d.dept_id, d.dept_name, count(DISTINCT e.emp_id) AS total_employees,
  CAST(coalesce(sum(e.salary), 0) AS DECIMAL(28,2)) AS total_salaries,
  count(DISTINCT p.project_id) AS total_projects,
  CAST(coalesce(sum(p.budget), 0) AS DECIMAL(28,2)) AS total_project_budget
FROM departments d LEFT JOIN employees e ON d.dept_id = e.dept_id
LEFT JOIN projects p ON d.dept_id = p.dept_id
GROUP BY d.dept_id, d.dept_name
"""


def refresh_dept_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Recompute the stored summary in full and publish it as a new version.

    Readers keep the previous version until the new one is committed.
    """
    t = Tables(spark, tables_dir)
    summary = dept_summary(t.departments, t.employees, t.projects)
    require_unique(summary, ["dept_id"], "dept_summary")
    store = job_tables(spark, "dept_summary", root)
    store.publish({"dept_summary": summary})
    return store.read("dept_summary")


def run_dept_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_dept_summary(spark, tables_dir)


def high_budget_projects(projects: DataFrame, departments: DataFrame) -> DataFrame:
    tier = (
        F.when(F.col("budget") > 150000, "critical review required")
        .when(F.col("budget") > 100000, "management approval needed")
        .otherwise("standard process")
    )
    return (
        projects.filter(F.col("budget") > 75000)
        .join(departments.select("dept_id", "dept_name"), "dept_id")
        .select("project_id", "project_name", "budget", "dept_name", "created_date", tier.alias("approval_status"))
    )


HIGH_BUDGET_PROJECTS_SQL = """
SELECT p.project_id, p.project_name, p.budget, d.dept_name, p.created_date,
  CASE WHEN p.budget > 150000 THEN 'critical review required'
       WHEN p.budget > 100000 THEN 'management approval needed' ELSE 'standard process' END
       AS approval_status
FROM projects p JOIN departments d ON p.dept_id = d.dept_id WHERE p.budget > 75000
"""


def run_high_budget_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return high_budget_projects(t.projects, t.departments)


def employee_manager(employees: DataFrame) -> DataFrame:
    managers = employees.select(F.col("emp_id").alias("manager_id"), full_name().alias("manager"))
    return employees.select("emp_id", full_name().alias("employee"), "manager_id").join(
        managers, "manager_id", "left"
    ).select("emp_id", "employee", "manager_id", "manager")


EMPLOYEE_MANAGER_SQL = """
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS employee, e.manager_id,
       m.first_name || ' ' || m.last_name AS manager
FROM employees e LEFT JOIN employees m ON e.manager_id = m.emp_id
"""


def run_employee_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_manager(Tables(spark, tables_dir).employees)


def org_orphans_reconcile(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Orphans of both sides of the employee-department link, labelled by the missing side."""
    lonely_emp = employees.join(departments.select("dept_id"), "dept_id", "left_anti").select(
        F.lit("Employee without department").alias("record_status"),
        "emp_id",
        full_name().alias("emp_name"),
        F.lit(None).cast("long").alias("dept_id"),
        F.lit(None).cast("string").alias("dept_name"),
    )
    empty_dept = departments.join(
        employees.filter(F.col("dept_id").isNotNull()).select("dept_id"), "dept_id", "left_anti"
    ).select(
        F.lit("Department without employees").alias("record_status"),
        F.lit(None).cast("long").alias("emp_id"),
        F.lit(None).cast("string").alias("emp_name"),
        "dept_id",
        "dept_name",
    )
    return lonely_emp.unionByName(empty_dept)


ORG_ORPHANS_RECONCILE_SQL = """
SELECT CASE WHEN e.emp_id IS NULL THEN 'Department without employees'
            ELSE 'Employee without department' END AS record_status,
       e.emp_id, e.first_name || ' ' || e.last_name AS emp_name, d.dept_id, d.dept_name
FROM employees e FULL JOIN departments d ON e.dept_id = d.dept_id
WHERE e.emp_id IS NULL OR d.dept_id IS NULL
"""


def run_org_orphans_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return org_orphans_reconcile(t.employees, t.departments)


def building_staff_directory(employees: DataFrame, departments: DataFrame, building: str = "Building A") -> DataFrame:
    """All employees; department details only where the department is in ``building``.

    The building test sits in the join condition, so unmatched employees stay
    with NULL details (moving it to a filter would drop them).
    """
    depts = departments.filter(F.col("location") == building).select("dept_id", "dept_name", "location")
    return employees.join(depts, "dept_id", "left").select(
        "emp_id", full_name().alias("emp_name"), "salary", "dept_name", "location"
    )


BUILDING_STAFF_DIRECTORY_SQL = """
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS emp_name, e.salary, d.dept_name, d.location
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id AND d.location = 'Building A'
"""


def run_building_staff_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return building_staff_directory(t.employees, t.departments)


def individual_contributors(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees who manage neither an employee nor a department.

    The ids are compared as sets, so a manager of many is no hot key and NULL
    managers rule nobody out.
    """
    managers = employees.select("manager_id").unionByName(departments.select("manager_id"))
    free = employees.select("emp_id").subtract(managers.select(F.col("manager_id").alias("emp_id")))
    return employees.join(free, "emp_id", "left_semi").select("emp_id", "first_name", "last_name", "dept_id", "manager_id")


INDIVIDUAL_CONTRIBUTORS_SQL = """
SELECT emp_id, first_name, last_name, dept_id, manager_id FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM employees m WHERE m.manager_id = e.emp_id)
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.manager_id = e.emp_id)
"""


def run_individual_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return individual_contributors(t.employees, t.departments)


def working_managers(employees: DataFrame, departments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Ids of those who manage an employee or a department and are also assigned to a project."""
    managers = employees.select("manager_id").unionByName(departments.select("manager_id")).filter("manager_id is not null")
    return managers.select(F.col("manager_id").alias("emp_id")).intersect(assignments.select("emp_id"))


WORKING_MANAGERS_SQL = """
(SELECT manager_id AS emp_id FROM employees WHERE manager_id IS NOT NULL
 UNION SELECT manager_id FROM departments WHERE manager_id IS NOT NULL)
INTERSECT SELECT emp_id FROM assignments
"""


def run_working_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return working_managers(t.employees, t.departments, t.assignments)


def projects_of_unknown_departments(projects: DataFrame, departments: DataFrame) -> DataFrame:
    """Projects whose department is not in the register; one without a department is not known to be missing."""
    return not_in(projects, "dept_id", departments, "dept_id").select("project_id", "project_name", "dept_id")


PROJECTS_OF_UNKNOWN_DEPARTMENTS_SQL = """
SELECT project_id, project_name, dept_id FROM projects WHERE dept_id NOT IN (SELECT dept_id FROM departments)
"""


def run_projects_of_unknown_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return projects_of_unknown_departments(t.projects, t.departments)
