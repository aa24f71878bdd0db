"""Thin a large table to rows whose key may occur in a small one, before an exact join.

The keys of the small table set bits in a table of fixed size, which is
broadcast.  Rows of the large table whose bit is not set are dropped where they
are read, so only a remainder is shuffled.  A chance hit only lets a row through
to the exact join; with more keys than bits the filter lets most rows through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bit table has this many words of 64 bits at most (16 MB with their numbers).
WORDS = 1 << 20


def rows_with_likely_keys(large: DataFrame, small: DataFrame, key: str) -> DataFrame:
    """Rows of ``large`` whose ``key`` may be among those of ``small``; none with a null key."""
    place = F.xxhash64(key)
    word, bit = F.pmod(place, F.lit(WORDS)), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}), 58) as int))")
    table = small.filter(F.col(key).isNotNull()).groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    rows = large.filter(F.col(key).isNotNull()).withColumn("_word", word)
    return rows.join(F.broadcast(table), "_word").filter(F.col("_bits").bitwiseAND(bit) != 0).select(large.columns)
