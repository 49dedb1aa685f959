"""Column expressions used across the jobs; all are native Spark expressions."""

from skylanes.functions.columns import (
    date_label,
    dataset_name,
    file_date,
    has_month,
    is_weekly_extract,
    month_token,
    week_start,
)

__all__ = [
    "date_label",
    "dataset_name",
    "file_date",
    "has_month",
    "is_weekly_extract",
    "month_token",
    "week_start",
]
