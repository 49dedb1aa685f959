"""Scalar column expressions.

Everything here builds a ``Column`` from built-in functions, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month inside an extract file name: four digits, an underscore, two digits.
MONTH_PATTERN = r"\d{4}_\d{2}"
# Marker of a weekly extract in a file name (monthly ones carry "_M_").
WEEKLY_MARKER = "_W_"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_month(name: Column | str) -> Column:
    return _c(name).rlike(MONTH_PATTERN)


def is_weekly_extract(name: Column | str) -> Column:
    """True for names that hold ``_W_`` and a ``YYYY_MM`` month (case-sensitive)."""
    return _c(name).contains(WEEKLY_MARKER) & has_month(name)


def month_token(name: Column | str) -> Column:
    """First ``YYYY_MM`` run of a file name as ``YYYY-MM``; NULL when there is none.

    The month is not checked to be a real calendar month.
    """
    token = F.regexp_extract(_c(name), MONTH_PATTERN, 0)
    return F.when(token != "", F.translate(token, "_", "-"))


def dataset_name(name: Column | str) -> Column:
    """File name without a trailing ``.gz``."""
    return F.regexp_replace(_c(name), r"\.gz$", "")


def week_start(anchor: Column | str, week: Column | str) -> Column:
    """Start of a provider week: the year's week-1 date plus ``7 * (week - 1)`` days.

    Week 0 lands one week before the anchor; weeks past the year's end are not
    checked. NULL when the anchor or the week is NULL.
    """
    return F.date_add(_c(anchor), ((_c(week) - 1) * 7).cast("int"))


def date_label(day: Column | str) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(_c(day), "yyyy-MM-dd")


def file_date(file_name: Column | str) -> Column:
    """Date named by the first ten characters of a file name such as ``2015-01-05.csv``.

    NULL when they do not form a valid ``YYYY-MM-DD`` date.
    """
    head = F.substring(_c(file_name), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
