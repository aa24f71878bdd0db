"""Deletes over the reference graph against a plain loop."""

from __future__ import annotations

import random

import pytest

from tallyframe.operators.cascade import deletable
from tallyframe.plans.changes import inactive_staff_purge
from tallyframe.sources.tables import Tables

LINKS = "child_table string, child_id long, parent_table string, parent_id long, cascades boolean"


def plain(asked, links):
    """Drop one request after another until what the others delete leaves no reference dangling."""
    asked = set(asked)
    while True:
        going = set(asked)
        while more := {(c, ci) for c, ci, p, pi, cascades in links if cascades and (p, pi) in going} - going:
            going |= more
        kept = {(p, pi) for c, ci, p, pi, _ in links if (c, ci) not in going and (p, pi) in going}
        if not kept:
            return going
        while more := {(p, pi) for c, ci, p, pi, _ in links if (c, ci) in kept and (p, pi) in going} - kept:
            kept |= more
        asked -= kept


def check(spark, asked, links):
    got = deletable(spark.createDataFrame(sorted(asked), "table string, id long"), spark.createDataFrame(links, LINKS))
    assert {tuple(r) for r in got.collect()} == plain(asked, links)


def test_cycles_and_levels(spark):
    # Made-up orders: a cycle of cascades, one of restrictions, and a chain that an outside row holds at its end.
    links = [
        ("a", 1, "a", 2, True), ("a", 2, "a", 1, True),
        ("b", 1, "b", 2, False), ("b", 2, "b", 1, False),
        ("c", 2, "c", 1, True), ("c", 3, "c", 2, True), ("d", 9, "c", 3, False), ("e", 1, "c", 1, True), ("e", 1, "f", 1, False),
        ("g", 1, "g", 1, False),
    ]
    asked = {("a", 1), ("b", 1), ("b", 2), ("c", 1), ("f", 1), ("g", 1)}
    assert plain(asked, links) == {("a", 1), ("a", 2), ("b", 1), ("b", 2), ("g", 1)}
    check(spark, asked, links)


@pytest.mark.parametrize("seed", range(3))
def test_random_references(spark, seed):
    rng = random.Random(seed)
    node = lambda: (rng.choice("xyz"), rng.randint(1, 12))
    links = [(*node(), *node(), rng.random() < 0.6) for _ in range(22)]
    check(spark, {node() for _ in range(12)}, links)


def test_managers_go_with_their_last_reports(spark, sf001):
    t = Tables(spark, sf001)
    outcome, employees, assignments = inactive_staff_purge(t.employees, t.departments, t.assignments)
    t_employees, t_departments = t.employees.collect(), t.departments.collect()
    links = [("assignments", r.assignment_id, "employees", r.emp_id, True) for r in t.assignments.collect()]
    links += [("employees", r.emp_id, "employees", r.manager_id, False) for r in t.employees.collect() if r.manager_id is not None]
    links += [("departments", r.dept_id, "employees", r.manager_id, False) for r in t.departments.collect() if r.manager_id is not None]
    inactive = {r.emp_id for r in t.employees.filter("status = 'Inactive'").collect()}
    gone = plain({("employees", i) for i in inactive}, links)
    assert {r.emp_id: r.outcome for r in outcome.collect()} == {i: "deleted" if ("employees", i) in gone else "restricted" for i in inactive}
    assert employees.count() + assignments.count() + len(gone) == t.employees.count() + t.assignments.count()
    assert {r.outcome for r in outcome.collect()} == {"deleted", "restricted"}
    stays = lambda r: r.emp_id is None or ("employees", r.emp_id) not in gone
    for r in outcome.collect():
        assert r.staying_reports == sum(e.manager_id == r.emp_id != e.emp_id and stays(e) for e in t_employees)
        assert r.managed_departments == sum(d.manager_id == r.emp_id for d in t_departments)
        assert (r.outcome == "deleted") == (r.staying_reports == r.managed_departments == 0)
