"""Equal-width histogram bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def widened_bounds(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Bounds of the binned range; a constant column is widened by 0.5 each way."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin index b in 0..bins-1 with ``lo + b*w <= x < lo + (b+1)*w``; the maximum joins the last bin.

    The first guess from a division is corrected against the two bounds
    computed exactly as they are reported, so a value on a boundary always
    lands in the bin whose lower bound it equals.
    """
    width = (hi - lo) / F.lit(float(bins))
    guess = F.floor((x - lo) / width).cast("int")
    lower = lo + guess.cast("double") * width
    upper = lo + (guess + 1).cast("double") * width
    fixed = F.when(x < lower, guess - 1).when(x >= upper, guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))


def bin_lower(b: Column, lo: Column, hi: Column, bins: int) -> Column:
    return lo + b.cast("double") * ((hi - lo) / F.lit(float(bins)))


def bin_upper(b: Column, lo: Column, hi: Column, bins: int) -> Column:
    return lo + (b + 1).cast("double") * ((hi - lo) / F.lit(float(bins)))
