"""Joins against small tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is broadcast after counting it.
BROADCAST_ROW_LIMIT = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``small`` into ``big``, broadcasting it only when it is proven small.

    The small side is counted first (a cheap job over an already small table);
    beyond ``max_rows`` the plain join is left to the optimizer and adaptive
    execution, which shuffle both sides on the keys.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def join_bounded(big: DataFrame, small: DataFrame, on, how: str, bound: int | None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join with a side whose row count is bounded by construction (a top-n, a k-row model).

    ``bound`` is that guaranteed maximum; without one the size is checked as
    in :func:`join_small`.
    """
    if bound is None:
        return join_small(big, small, on, how, max_rows)
    if bound <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
