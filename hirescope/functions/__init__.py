"""Column expressions: exact percentages and means, whole days, enum ordinals, text keys."""

from hirescope.functions.expressions import (
    TEXT_COLLATION,
    band,
    cents,
    normalized_email,
    ordinal,
    pct,
    round_div,
    round_div_int,
    text_key,
    unit_hash,
    whole_days,
)

__all__ = [
    "TEXT_COLLATION", "band", "cents", "normalized_email", "ordinal", "pct", "round_div",
    "round_div_int", "text_key", "unit_hash", "whole_days",
]
