"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a derived side may have to be broadcast.  Derived
# sides here are one row per series or per currency, a few hundred bytes
# each, so this bound keeps a broadcast well under a few hundred MiB.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return `df` with a broadcast hint when it has at most `max_rows` rows.

    The side is persisted first so the count and the later join read the
    same materialised rows.  Beyond the bound no hint is given and the
    optimizer plans a shuffle join (or adaptive execution converts it when
    the measured size allows).
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
