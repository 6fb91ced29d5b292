"""Column expressions shared by the models: JSON access, casts, dates, rounding."""

from fleetmart.functions.scalar import (
    date_key,
    day_of_week_sunday0,
    first_of_month,
    month_name,
    pct_one_decimal,
    round_half_away_int,
    round_half_even_long,
    weekday_monday1,
    weekday_name,
)
from fleetmart.functions.json import json_array_field, json_text, parse_json_lenient

__all__ = [
    "date_key",
    "day_of_week_sunday0",
    "first_of_month",
    "json_array_field",
    "json_text",
    "month_name",
    "parse_json_lenient",
    "pct_one_decimal",
    "round_half_away_int",
    "round_half_even_long",
    "weekday_monday1",
    "weekday_name",
]
