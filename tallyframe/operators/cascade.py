"""Deletes that follow declared references over any number of tables and levels.

A reference either cascades (the referring row goes with the row it refers to)
or restricts (the referring row must not lose it).  Of the rows asked for, the
largest set goes whose deletion leaves no reference dangling: a row that stays
keeps every row it refers to, and these keep theirs in turn.  References of a
table to itself and cycles are fine.

Rows move in rounds over the reference graph, each round one join for all rows
that the last one reached.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import reliable_checkpoint

NODE = ["table", "id"]


@dataclass(frozen=True)
class Reference:
    """``child.column`` holds keys of ``parent``."""

    child: str
    column: str
    parent: str
    cascades: bool


def reference_links(tables: dict[str, DataFrame], keys: dict[str, str], references: list[Reference]) -> DataFrame:
    """One row for each non-null reference: child, parent, and whether it cascades."""
    links = None
    for r in references:
        found = tables[r.child].filter(F.col(r.column).isNotNull()).select(
            F.lit(r.child).alias("child_table"), F.col(keys[r.child]).alias("child_id"), F.lit(r.parent).alias("parent_table"), F.col(r.column).alias("parent_id"), F.lit(r.cascades).alias("cascades")
        )
        links = found if links is None else links.unionByName(found)
    return links


def _ends(links: DataFrame, near: str, far: str) -> DataFrame:
    return links.select(F.col(f"{near}_table").alias("table"), F.col(f"{near}_id").alias("id"), F.struct(F.col(f"{far}_table").alias("table"), F.col(f"{far}_id").alias("id")).alias("far"))


def _reachable(start: DataFrame, links: DataFrame) -> DataFrame:
    """``start`` and all nodes that links lead to from there."""
    seen = newest = reliable_checkpoint(start.select(*NODE).distinct())
    while not newest.isEmpty():
        newest = reliable_checkpoint(newest.join(links, NODE).select("far.*").distinct().join(seen, NODE, "left_anti"))
        seen = seen.unionByName(newest)
    return reliable_checkpoint(seen)


def deletable(asked: DataFrame, links: DataFrame) -> DataFrame:
    """``table`` and ``id`` of every row that goes when the ``asked`` ones are deleted as far as references allow."""
    links = reliable_checkpoint(links)
    down = _ends(links.filter("cascades"), "parent", "child")
    while True:
        going = _reachable(asked, down)
        inside = _ends(links, "child", "parent").join(going.select(F.struct(*NODE).alias("far")), "far", "left_semi")
        held = reliable_checkpoint(inside.join(going, NODE, "left_anti").select("far.*").distinct())
        if held.isEmpty():
            return going
        asked = reliable_checkpoint(asked.select(*NODE).join(_reachable(held, inside), NODE, "left_anti"))
