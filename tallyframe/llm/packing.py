"""Packs tokenised documents into training rows of fixed length.

Documents longer than a row are split without loss; pieces that fill a row
alone become one.  The others are packed by best-fit decreasing: longest first,
each into the row with the least room that still takes it.  A segment tree over
the possible amounts of room finds that row in a logarithmic number of steps.
Each run of documents is packed by itself, so nothing is shuffled and memory
stays bounded; only the last rows of a run have much room left.

Columns of a packed row:

* ``row_id``       unique id
* ``n_tokens``     ids in use; the rest of the row is padding
* ``input_ids``    little-endian ids, ``uint16`` if the vocabulary allows, else ``uint32``
* ``position_ids`` like ``input_ids``: the position within its segment, restarting at 0
* ``cu_seqlens``   cumulative segment lengths, from 0 to ``n_tokens``
* ``doc_ids``      the document of each segment
* ``doc_offsets``  where in its document's ids each segment begins
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.bpe import Codec
from tallyframe.llm.shingles import slices

_SQL = "row_id long, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
_SCHEMA = pa.schema(
    [
        ("row_id", pa.int64()),
        ("n_tokens", pa.int32()),
        ("input_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_offsets", pa.list_(pa.int64())),
    ]
)


class Rooms:
    """Open rows by the room they have left; finds the tightest that fits."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = bytearray(2 * self.leaves)  # whether any row lies under a node
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``size``, and that room."""
        node = size + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: what lies further right is under an ancestor's sibling
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node //= 2
                self.filled[node] = 0
        return row, room


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Positions of the pieces of each row, by best-fit decreasing."""
    rooms, rows = Rooms(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, room = rooms.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > size:
            rooms.add(room - size, row)
    return rows


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, padding: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows of ``length`` ids that hold every token of every document once.

    Null and empty texts have no tokens and appear in no row.  A document
    without an id is packed with a null id, and repeated rows are packed each.
    """

    def run(batches):
        codec = Codec(tokenizer)
        kind = np.dtype("<u2" if len(codec.token_sizes) <= 1 << 16 else "<u4")
        steps = np.arange(length, dtype=kind)
        row_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text"):
                doc_ids = part.column("doc_id").to_pylist()
                ids, bounds = codec.encode(part.column("text"))
                ids = ids.astype(kind)
                pieces = -(-np.diff(bounds) // length)
                doc = np.repeat(np.arange(len(doc_ids)), pieces)
                offsets = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                starts = bounds[:-1][doc] + offsets
                sizes = np.minimum(length, bounds[1:][doc] - starts)
                out = []
                for row in best_fit(sizes, length):
                    ends = np.cumsum(sizes[row])
                    cells, places = np.full(length, padding, kind), np.zeros(length, kind)
                    begin = 0
                    for piece, end in zip(row, ends.tolist()):
                        cells[begin:end] = ids[starts[piece] : starts[piece] + end - begin]
                        places[begin:end] = steps[: end - begin]
                        begin = end
                    out.append((row_id, begin, cells.tobytes(), places.tobytes(), [0, *ends.tolist()], [doc_ids[doc[p]] for p in row], offsets[row].tolist()))
                    row_id += 1
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _SCHEMA)], schema=_SCHEMA)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, _SQL)


def write_packed(packed: DataFrame, path: str) -> DataFrame:
    """Write packed rows as Parquet under a new ``path`` and return them as read from there."""
    packed.write.mode("errorifexists").parquet(path)
    return packed.sparkSession.read.parquet(path)
