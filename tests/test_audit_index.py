"""The index of audited values: exact numbers, odd images, and searches that skip most of it."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyframe.plans import audit_index
from tallyframe.plans.audit_index import audit_value_index, entries_with, plain_number, run_audit_value_index
from tallyframe.sources.schemas import AUDIT_LOG


@given(st.from_regex(r"-?(0|[1-9][0-9]{0,40})(\.[0-9]{1,30})?([eE][+-]?[0-9]{1,2})?", fullmatch=True))
def test_numbers_keep_their_value_and_have_one_spelling(text):
    got, value = plain_number(text), Decimal(text)
    assert Decimal(got) == value
    whole = format(value, "f")
    assert got == ((whole.rstrip("0").rstrip(".") if "." in whole else whole) if value else "0")


def test_odd_images(spark):
    # Made-up row images.
    images = {
        1: '{"n": 5e5, "s": "5e5", "b": true, "t": "true", "z": null, "o": {"x": 1, "x": 2}, "l": [1]}',
        2: '{"n": 1, "n": 500000.00, "": " a\\u0041\\n"}', 3: '{"n": NaN}', 4: "[1]", 5: "{'n': 1}", 6: '{"n": 1} x', 7: "", 8: None, 9: '{"N": -0.0, "n": 123456789012345678901234567890123456789012.50}',
        10: '{"s": "\\ud800", "e": 1e99999}',
    }
    rows = [(i, "accounts", 1, "UPDATE", '{"n": 5e-1}' if i == 8 else None, image, "test", None, None) for i, image in images.items()]
    index = audit_value_index(spark.createDataFrame(rows + rows[:2], AUDIT_LOG))
    assert sorted(tuple(r) for r in index.select("log_id", "image", "field", "kind", "value").collect()) == sorted([
        (1, "new", "n", "number", "500000"), (1, "new", "s", "string", "5e5"), (1, "new", "b", "boolean", "true"), (1, "new", "t", "string", "true"),
        (2, "new", "n", "number", "500000"), (2, "new", "", "string", " aA\n"), (8, "old", "n", "number", "0.5"),
        (9, "new", "N", "number", "0"), (9, "new", "n", "number", "123456789012345678901234567890123456789012.5"),
        (10, "new", "s", "string", "?"), (10, "new", "e", "number", "1e99999"),
    ])
    found = lambda *search: sorted(r.log_id for r in entries_with(index, *search).collect())
    assert found("n", "5E+5") == [1, 2] and found("s", "5e5") == [1] and found("s", "500000") == [] and found("b", "true") == [1] and found("n", "0.50", "old") == [8]


def test_tasks_follow_the_entries(spark, monkeypatch):
    monkeypatch.setattr(audit_index, "TASK_ENTRIES", 10)
    log = spark.range(40).selectExpr("id as log_id", "cast(null as string) as old_values", "concat('{\"a\": ', id, '}') as new_values")
    index = audit_index.audit_value_index(log)
    assert index.rdd.getNumPartitions() == 4 and index.count() == 40
