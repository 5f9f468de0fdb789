"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a narrow lookup side may have to be broadcast.
# Lookup sides used with this helper are a few dozen bytes per row, so this
# keeps a broadcast below about 100 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only when it has at most ``max_rows`` rows.

    The check runs a bounded count (``limit(max_rows + 1)``) on the lookup side
    only. Beyond the bound the plain side is returned and the join is planned
    as a shuffle join, where adaptive execution splits skewed keys.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
