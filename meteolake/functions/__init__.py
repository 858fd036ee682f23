"""Column-level helpers: parsing, rounding, scoring and time keys."""

from meteolake.functions.scalar import (
    analysis_date,
    day_type,
    energy_potential,
    fixed_point_units,
    json_value_count,
    month_start,
    normalize_condition,
    parse_timestamp,
    round_temperature,
    stable_mean,
    utc_date,
    utc_hour,
    utc_month_start,
)

__all__ = [
    "analysis_date",
    "day_type",
    "energy_potential",
    "fixed_point_units",
    "json_value_count",
    "month_start",
    "normalize_condition",
    "parse_timestamp",
    "round_temperature",
    "stable_mean",
    "utc_date",
    "utc_hour",
    "utc_month_start",
]
