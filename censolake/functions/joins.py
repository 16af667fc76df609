"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (the source catalog, lookups) are broadcast only when their
# row count is proven below this bound; beyond it Spark plans a shuffle join and
# adaptive execution handles skew.
MAX_BROADCAST_ROWS = 2_000_000


def dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a stored dimension table when it is provably small."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
