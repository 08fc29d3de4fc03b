"""Column expressions that turn text fields into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run the same way on tables and streams.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
# \z is the very end; $ would also match before a last line break.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """Empty text becomes NULL; any other text is kept exactly."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_decimal(c) -> Column:
    """Decimal text to DOUBLE; 'NaN' gives NaN, anything else NULL.

    The text is not trimmed: ' 1' is not a number here.
    """
    c = _col(c)
    return (F.when(c.rlike(DECIMAL_PATTERN), c.cast("double"))
            .when(c == F.lit("NaN"), F.lit(float("nan"))))


def parse_int(c) -> Column:
    """Integer text within INT range to INT; anything else NULL ('1.0' too)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_popularity(c) -> Column:
    """Popularity text to DOUBLE after removing surrounding spaces.

    A decimal number gives its value and 'NaN' gives NaN; everything else,
    including NULL, empty text, 'n/a' and 'unknown', gives NULL.
    """
    t = F.trim(_col(c))
    return parse_decimal(t)


def popularity_kind(c) -> Column:
    """Classify raw popularity text: missing, nan, number or text."""
    c = _col(c)
    t = F.trim(c)
    return (F.when(c.isNull() | (c == F.lit("")), F.lit("missing"))
            .when(c == F.lit("NaN"), F.lit("nan"))
            .when(t.rlike(DECIMAL_PATTERN), F.lit("number"))
            .otherwise(F.lit("text")))


def is_missing(c) -> Column:
    """NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_finite(c) -> Column:
    """Neither NULL, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
