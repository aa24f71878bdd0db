"""Column helpers for the places where Spark's defaults differ from the ledger's SQL semantics."""

from tallyframe.functions.scalar import (
    completed_years,
    full_name,
    money,
    one_per_key,
    round_half_up,
    utc_date,
    utc_hour,
)

__all__ = [
    "completed_years",
    "full_name",
    "money",
    "one_per_key",
    "round_half_up",
    "utc_date",
    "utc_hour",
]
