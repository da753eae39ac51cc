"""Subscriber key expressions.

Raw keys arrive bare, with a ``0``, ``91`` or ``+91`` prefix, as short numbers
or with trailing spaces. The normalised key is the last 10 characters, with
no trimming; anything shorter collapses into one sentinel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from prepaidlens.config import KEY_WIDTH, SENTINEL_KEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c, width: int = KEY_WIDTH) -> Column:
    """Last ``width`` characters of the key; shorter keys become the sentinel."""
    c = _col(c)
    return (F.when(F.length(c) < width, F.lit("0" * width))
            .otherwise(F.right(c, F.lit(width))))


def key_kind(c, width: int = KEY_WIDTH) -> Column:
    """'short', 'bare' or 'prefixed' by the raw key's length."""
    n = F.length(_col(c))
    return (F.when(n < width, F.lit("short"))
            .when(n == width, F.lit("bare"))
            .otherwise(F.lit("prefixed")))


def key_is_canonical(c, width: int = KEY_WIDTH) -> Column:
    """True when the key is exactly ``width`` ASCII digits."""
    return F.coalesce(_col(c).rlike(f"^[0-9]{{{width}}}$"), F.lit(False))


__all__ = ["normalize_key", "key_kind", "key_is_canonical", "SENTINEL_KEY"]
