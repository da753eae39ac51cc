"""Recharge amount expressions.

Amounts are decimal text in rupees. A valid amount has an optional minus sign,
digits and an optional fraction; it is truncated toward zero (49.9 counts as
49, -0.5 as 0) by keeping its integer digits, which avoids any floating point
rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_amount(c) -> Column:
    """Integer part of decimal text as a bigint; NULL for other text or overflow."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT),
                  F.regexp_extract(c, r"^(-?[0-9]+)", 1).try_cast("bigint"))


def amount_is_decimal(c) -> Column:
    """True when the text is a decimal number that fits a bigint once truncated."""
    return F.coalesce(truncated_amount(c).isNotNull(), F.lit(False))
