"""Column expressions shared by the jobs; all run inside whole-stage codegen."""

from encore.functions.columns import (
    detail_entry,
    fill_on_miss,
    order_struct,
    rating_value,
    utc_day,
    valid_rating,
)

__all__ = ["detail_entry", "fill_on_miss", "order_struct", "rating_value", "utc_day", "valid_rating"]
