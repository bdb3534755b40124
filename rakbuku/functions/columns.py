"""Column expressions used across jobs.

All helpers return ``Column`` objects built from built-in Spark functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical loyalty status labels, best first, with their report rank.
HERO = "Hero Customer"
MID = "Mid attention"
HIGH = "High attention"
INACTIVE = "Inactive"
TRADER = "Trader"
STATUS_RANK = {HERO: 5, MID: 4, HIGH: 3, INACTIVE: 2, TRADER: 1}

# Sales channel code of the retail pool; a null channel means retail.
RETAIL_POOL = "001"


def as_date(value: str | dt.date) -> dt.date:
    """Accept 'yyyy-MM-dd' text or a date; always return a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lit_date(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def trimmed(c: str | Column) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def non_blank(c: str | Column) -> Column:
    """True when the text is not null and not empty after trimming."""
    return F.coalesce(trimmed(c), F.lit("")) != ""


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or null when empty."""
    t = trimmed(c)
    return F.when(t != "", t)


def norm_email(c: str | Column) -> Column:
    """Trimmed lower-cased email, null when blank."""
    return blank_to_null(F.lower(F.col(c) if isinstance(c, str) else c))


def ci_key(c: str | Column) -> Column:
    """Key for equality ignoring case and surrounding spaces."""
    return F.lower(trimmed(c))


def pool_or_retail(c: str | Column = "sales_pool") -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(RETAIL_POOL))


def month_key(c: str | Column) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def month_start(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "MM")


def month_offset(start: str | Column, later: str | Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``later`` (31 Dec -> 1 Jan is 1)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(later) if isinstance(later, str) else later
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def nz(c: str | Column) -> Column:
    """Null-safe text for concatenation: null becomes ''."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def safe_div(a: Column, b: Column) -> Column:
    """a / b, null when b is zero or null (never raises under ANSI)."""
    return F.try_divide(a, b)


def status_rank(c: str | Column = "status") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, rank in STATUS_RANK.items():
        expr = (F.when(col == label, rank) if expr is None
                else expr.when(col == label, rank))
    return expr.otherwise(0)


def seconds_to_clock(c: str | Column) -> Column:
    """Seconds after midnight as 'HH:mm:ss' (independent of the session zone)."""
    s = F.col(c) if isinstance(c, str) else c
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"),
                           ((s % 3600) / 60).cast("int"), (s % 60).cast("int"))


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly (backslash and quote escaped)."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    """A back-quoted Spark SQL column name."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_array(values) -> str:
    """A Spark SQL ``array<string>`` literal of ``values`` (possibly empty)."""
    return "CAST(array(" + ", ".join(sql_string(v) for v in values) + ") AS array<string>)"


def without_brackets(c: Column) -> Column:
    """Text without its parts in square or round brackets; each kind closes only its own."""
    return F.regexp_replace(c, r"\[[^\]]*\]|\([^)]*\)", "")
