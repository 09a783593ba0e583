"""Lenient text-to-number parsing for listing and request fields.

Every rule here is a JVM-side Column expression, so parsing stays inside
whole-stage codegen and is pushed through the scan like any projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional surrounding spaces, an optional sign, digits with an
# optional point and fraction (or a point and digits), an optional exponent.
# 'NaN', 'inf', hex floats and suffixed forms such as '3d' are not numbers, nor is
# text that ends in a line break (which $ would let through, so the end is \z).
NUMERIC_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# A whole number: optional surrounding spaces, an optional sign, digits.
WHOLE_PATTERN = r"^ *[+-]?[0-9]+ *\z"

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """Turn NaN and +/- infinity into NULL; other values pass unchanged."""
    c = _col(c)
    return F.when(F.abs(c) < F.lit(INF), c)


def number_or_null(c) -> Column:
    """Text that is a number in the sense of NUMERIC_PATTERN as a double, else NULL.

    Unlike ``coerce_numeric`` the result may be infinite ('1e999'); pass it
    through ``finite`` in a later projection.
    """
    c = _col(c)
    return F.when(c.rlike(NUMERIC_PATTERN), F.trim(c).try_cast("double"))


def coerce_numeric(c) -> Column:
    """Read text as a double when it is a number, else NULL.

    Commas are not removed, so '1,800' is NULL. Non-string inputs are cast to
    double directly. Overflowing exponents ('1e999') become NULL.
    """
    c = _col(c).cast("string")
    parsed = F.when(c.rlike(NUMERIC_PATTERN), F.trim(c).try_cast("double"))
    return finite(parsed)


def parse_currency(c) -> Column:
    """Asking price: remove every '$' and ',', then read a number, else NULL."""
    cleaned = F.translate(_col(c).cast("string"), "$,", "")
    return coerce_numeric(cleaned)


def parse_days(c) -> Column:
    """Days on market: exactly 'Listed' is 0, a number is read, anything else is 0."""
    c = _col(c).cast("string")
    return F.when(c == F.lit("Listed"), F.lit(0.0)).otherwise(
        F.coalesce(coerce_numeric(c), F.lit(0.0))
    )


def is_whole_number(c) -> Column:
    """True when the text is a whole number (sign and digits only)."""
    return _col(c).rlike(WHOLE_PATTERN)


def is_number(c) -> Column:
    """True when the text is a number in the sense of NUMERIC_PATTERN."""
    return _col(c).rlike(NUMERIC_PATTERN)


def whole_number_int(c) -> Column:
    """Whole-number text as an int; NULL when not whole or outside the int range."""
    c = _col(c)
    as_long = F.when(is_whole_number(c), F.trim(c).try_cast("long"))
    return F.when(as_long.between(-(2**31), 2**31 - 1), as_long.cast("int"))
