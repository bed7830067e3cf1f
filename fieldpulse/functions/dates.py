"""Strict ISO dates, date ranges and partition keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Exactly four-digit year, two-digit month and two-digit day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text strictly; anything else gives NULL.

    ``2024-4-7``, ``20240407``, ``07/04/2024``, padded text and impossible
    calendar dates such as ``2024-02-30`` are all NULL.  Spark's plain
    ``cast`` would accept some of these, so the pattern is checked first.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN),
                  F.try_to_date(text, "yyyy-MM-dd"))


def canonical_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def partition_key(d: Column) -> Column:
    """The ``date=yyyy-MM-dd`` folder name of a date partition."""
    return F.concat(F.lit("date="), canonical_date(d))


def as_date(value) -> dt.date:
    """A date parameter given as a ``date`` or strict ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Both ends are included; a reversed range is an error."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"start {s.isoformat()} is after end {e.isoformat()}")
    return s, e


def date_sequence(start, end) -> Column:
    """Array column of every date from start to end, inclusive.

    The range is checked first: without a step, ``sequence`` would silently
    count backwards for a reversed range.
    """
    s, e = check_range(start, end)
    return F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))


def range_days(start, end) -> int:
    s, e = check_range(start, end)
    return (e - s).days + 1


# Reference SQL (DuckDB) of the strict date parsing over every date text.
ISO_DATES_SQL = """
SELECT text, parsed, strftime(parsed, '%Y-%m-%d') AS canonical,
       'date=' || strftime(parsed, '%Y-%m-%d') AS partition
FROM (
  SELECT text, CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(text, '%Y-%m-%d') AS DATE) END AS parsed
  FROM (SELECT date_key AS text FROM scene_catalog UNION SELECT planting_date FROM field_features)
  WHERE text IS NOT NULL
)"""
