"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendsight import config

# Java regex for the whitespace that cleaning collapses: space, tab, line feed,
# carriage return, form feed and vertical tab. The no-break space is not in it.
WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"
REPEATED_WHITESPACE = r"[ \t\n\r\f\x0B]{2,}"


def quoted(column: str) -> str:
    """The column's name as SQL text. Wide tables are described in SQL text, because
    building one ``Column`` object for each step of each column takes seconds."""
    return "`" + column.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """The number as SQL text, to the last bit; infinite ones and NaN too."""
    return f"DOUBLE('{float(value)!r}')"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator when the denominator is positive, else NULL.

    A plain division would raise under ANSI mode for a zero divisor, and
    ``try_divide`` would accept negative divisors.
    """
    d = col(denominator)
    return F.when(d > 0, col(numerator) / d)


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def collapse_whitespace(c: str | Column) -> Column:
    """Collapse each whitespace run to one space and trim the ends; case stays."""
    return F.trim(F.regexp_replace(col(c), WHITESPACE_RUN, " "))


def null_if_placeholder(c: str | Column, value=config.DAY_PLACEHOLDER) -> Column:
    return F.nullif(col(c), F.lit(value))


def null_if_negative(c: str | Column) -> Column:
    x = col(c)
    return F.when(x >= 0, x)


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """round(100 * numerator / denominator, 2), halves away from zero; NULL for 0 rows."""
    d = col(denominator)
    return F.round(F.lit(100.0) * col(numerator) / F.when(d != 0, d), 2)


def income_segment(income: str | Column) -> Column:
    x = col(income)
    low, high = config.INCOME_BOUNDS
    return (
        F.when(x < low, "LOW_INCOME")
        .when(x < high, "MEDIUM_INCOME")
        .otherwise("HIGH_INCOME")
    )


def age_segment(age_years: str | Column) -> Column:
    x = col(age_years)
    young, adult = config.AGE_BOUNDS
    return F.when(x < young, "YOUNG").when(x < adult, "ADULT").otherwise("SENIOR")


def exposure_segment(income: str | Column, credit: str | Column) -> Column:
    inc, cred = col(income), col(credit)
    low, medium = config.EXPOSURE_BOUNDS
    unknown = inc.isNull() | (inc == 0) | cred.isNull()
    r = cred / F.when(inc != 0, inc)
    return (
        F.when(unknown, "UNKNOWN")
        .when(r < low, "LOW_EXPOSURE")
        .when(r < medium, "MEDIUM_EXPOSURE")
        .otherwise("HIGH_EXPOSURE")
    )


def flag(predicate: Column) -> Column:
    """A 0/1 int flag; a NULL predicate counts as 0."""
    return F.when(predicate, 1).otherwise(0).cast("int")


def short_type_name(data_type) -> str:
    """Spark's short SQL name of a type: string, int, bigint, double, ..."""
    return data_type.simpleString()
