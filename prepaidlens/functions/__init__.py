"""Column expressions and reusable aggregates shared by the operators."""

from prepaidlens.functions.amounts import amount_is_decimal, truncated_amount
from prepaidlens.functions.dates import (
    event_day_text,
    in_month,
    month_start,
    parse_data_date,
    parse_iso_date,
    parse_mdy_date,
    relative_week,
)
from prepaidlens.functions.keys import key_is_canonical, key_kind, normalize_key

__all__ = [
    "amount_is_decimal",
    "truncated_amount",
    "event_day_text",
    "in_month",
    "month_start",
    "parse_data_date",
    "parse_iso_date",
    "parse_mdy_date",
    "relative_week",
    "key_is_canonical",
    "key_kind",
    "normalize_key",
]
