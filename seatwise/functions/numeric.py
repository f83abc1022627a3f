"""Numeric column helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero, in double.

    ``floor(x * 10^p + 0.5) / 10^p`` gives the same bits in every engine that
    evaluates it in IEEE double, unlike the built-in decimal-based rounding.
    Negative values are mirrored so that halves go away from zero.
    """
    x = col_of(c).cast("double")
    scale = float(10 ** places)
    pos = F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    neg = -F.floor(-x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x >= 0, pos).otherwise(neg)


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` in double; ``default`` when the divisor is 0 or null."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    if default is None:
        return out
    return F.coalesce(out, F.lit(float(default)))


def seats(capacity: Column | str) -> Column:
    """Usable seats of a position: null capacity means one seat, non-positive none."""
    c = col_of(capacity)
    return F.when(c.isNull(), F.lit(1)).when(c <= 0, F.lit(0)).otherwise(c).cast("long")


def keyed_uniform(seed: int, *keys: Column | str, salt: str = "") -> Column:
    """A reproducible uniform draw in [0, 1) from a seed and row keys.

    The first 8 hex digits of ``md5('seed:salt:key1:key2...')`` read as an
    unsigned 32-bit integer and divided by 2**32.  The draw depends only on the
    keys, never on row order or partitioning.
    """
    parts = [F.lit(f"{seed}:{salt}")] + [col_of(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def finite_or(c: Column | str, default: float) -> Column:
    """Replace NaN and +/- infinity by ``default``; nulls stay null."""
    x = col_of(c).cast("double")
    bad = F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))
    return F.when(bad, F.lit(float(default))).otherwise(x)


def is_finite(c: Column | str) -> Column:
    x = col_of(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf")))
