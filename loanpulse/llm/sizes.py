"""Broadcasting behind a proven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of numbers that every executor can hold besides its own work.
MOST_BYTES = 8 << 20


def is_small(stored: DataFrame, most_bytes: int = MOST_BYTES) -> bool:
    """Whether all rows of a stored table of integers fit in ``most_bytes``.

    Each value counts eight bytes, so the row count proves the size.
    """
    return stored.count() <= most_bytes // (8 * len(stored.columns))


def broadcast_if_small(stored: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """Mark a stored table of integers for broadcasting if it is small; joins with a larger one shuffle."""
    return F.broadcast(stored) if is_small(stored, most_bytes) else stored
