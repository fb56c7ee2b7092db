"""Size-checked broadcasting of lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is shipped whole to every executor. A rate
# card has one row per carrier, zone and slab, so real cards sit far below
# this; anything larger is joined by a shuffle instead.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows``.

    The check runs a cheap ``limit(max_rows + 1).count()`` on the small side.
    Beyond the bound the side is returned unmarked and Spark plans a
    shuffle (sort-merge) join, with adaptive execution splitting skewed keys.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
