"""What the text classifiers share: a bounded labelled sample, and scores beside other columns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.llm.shingles import slices


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``per_label`` documents of each label, spread over all of them.

    Only the chosen ids are broadcast, whose number ``per_label`` bounds.
    """
    known = labels.filter(f"{label_col} in (0, 1) and {id_col} is not null").groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    step = F.when(F.col("label") == 1, max(1, sizes.get(1, 0) // per_label)).otherwise(max(1, sizes.get(0, 0) // per_label))
    chosen = known.filter(F.pmod(F.xxhash64("id"), step) == 0)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "label")


def with_results(docs: DataFrame, text_col: str, start: Callable[[], Callable[[pa.Array], tuple]], fields: str, keep_text: bool = False) -> DataFrame:
    """``docs``, without the text unless it is kept, with what a function of the texts returns for each.

    ``start`` runs once in each task and returns that function.  Columns of
    ``docs`` with the names in ``fields`` are replaced.
    """
    added = StructType.fromDDL(fields)
    others = [c for c in docs.columns if (keep_text or c != text_col) and c not in added.names]
    read = [*others, *([] if text_col in others else [text_col])]
    kinds = {"string": pa.string(), "double": pa.float64()}

    def run(batches):
        score = start()
        for batch in batches:
            for part in slices(batch, text_col):
                results = [pa.array(r, kinds[f.dataType.simpleString()]) for r, f in zip(score(part.column(text_col)), added)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *results], [*others, *added.names])

    return docs.select(*read).mapInArrow(run, StructType([*docs.select(*others).schema, *added]))


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam (Kingma and Ba, 2015) over the whole sample at each step."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        at -= rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-8)
    return at
