"""Exchange-rate, numbering and access-audit jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tallyframe.plans import access as A


def test_grant_revoke_semantics_on_small_log(spark):
    import datetime as dt

    from tallyframe.sources.schemas import GRANT_STATEMENTS

    t0 = dt.datetime(2024, 1, 1)
    # Made-up access statements for the test.
    log = [
        ("GRANT", "SELECT", "Accounts", None, "Viewer"),
        ("GRANT", "SELECT", "accounts", None, "viewer"),
        ("GRANT", "INSERT", "accounts", None, "entry"),
        ("GRANT", None, None, "viewer", "entry"),
        ("GRANT", None, None, "ENTRY", "analyst"),
        ("GRANT", "ALL", "audit_log", None, "analyst"),
        ("REVOKE", "DELETE", "audit_log", None, "analyst"),
        ("REVOKE", "UPDATE", "accounts", None, "viewer"),
        ("GRANT", None, None, "analyst", "bob"),
        ("REVOKE", None, None, "entry", "analyst"),
        ("GRANT", None, None, "entry", "analyst"),
    ]
    rows = [(i, t0 + dt.timedelta(hours=i), a, p, o, r, g) for i, (a, p, o, r, g) in enumerate(log)]
    statements = spark.createDataFrame(rows, GRANT_STATEMENTS)
    closure = {(r.member, r.role): r.depth for r in A.role_membership_closure(statements).collect()}
    assert closure == {
        ("entry", "viewer"): 1,
        ("analyst", "entry"): 1,
        ("analyst", "viewer"): 2,
        ("bob", "analyst"): 1,
        ("bob", "entry"): 2,
        ("bob", "viewer"): 3,
    }
    held = {(r.principal, r.object_name, r.privilege): r.direct for r in A.effective_privileges(statements).collect()}
    assert held[("viewer", "accounts", "SELECT")] is True
    assert held[("bob", "accounts", "SELECT")] is False
    assert held[("analyst", "audit_log", "UPDATE")] is True
    assert ("analyst", "audit_log", "DELETE") not in held
    assert held[("bob", "accounts", "INSERT")] is False
    assert ("viewer", "accounts", "UPDATE") not in held
