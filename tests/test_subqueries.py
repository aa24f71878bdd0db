"""NOT IN with NULLs on both sides, on small made-up rows."""

from __future__ import annotations

from tallyframe.operators.subqueries import delete_not_in, not_in


def _rows(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "x long")


def _vals(spark, vs):
    return spark.createDataFrame([(v,) for v in vs], "v long")


def test_plain_list_drops_nulls_and_members(spark):
    got = sorted(r.x for r in not_in(_rows(spark, [1, 2, 3, None]), "x", _vals(spark, [2]), "v").collect())
    assert got == [1, 3]


def test_null_in_list_rejects_every_row(spark):
    assert not_in(_rows(spark, [1, 2, None]), "x", _vals(spark, [2, None]), "v").count() == 0


def test_empty_list_keeps_every_row_even_null(spark):
    got = not_in(_rows(spark, [1, None]), "x", _vals(spark, []), "v").collect()
    assert sorted((r.x is None, r.x or 0) for r in got) == [(False, 1), (True, 0)]


def test_delete_not_in_keeps_referenced_and_null_keys(spark):
    change = delete_not_in(_rows(spark, [1, 2, 2, None]), "x", _vals(spark, [2, 5]), "v")
    assert sorted((r.x is None, r.x or 0) for r in change.table.collect()) == [(False, 2), (False, 2), (True, 0)]
    assert [r.x for r in change.changed.collect()] == [1]
