"""Parsing and cleaning expressions for the raw feed's text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The condition text that marks a clear sky; compared exactly.
CLEAR_SKY = "sky is clear"

# Reading times arrive as UTC wall-clock text in this form.
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
_DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Plain decimal text, optionally signed, with an optional exponent; blanks
# around it are allowed.  Anything else (hex floats, type suffixes, NaN,
# Infinity) is malformed, whatever the JVM parser would accept.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_BLANK_TEXT = r"^[\s\x{00A0}]*$"

# Temperatures above this many kelvin were delivered in thousandths.
RESCALE_ABOVE = 400.0
RESCALE_DIVISOR = 1000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_city(c) -> Column:
    """Header text to city name: each '_' becomes a space, nothing else."""
    return F.translate(_col(c), "_", " ")


def blank_text(c) -> Column:
    """True for empty or whitespace-only text (no-break space included)."""
    return _col(c).rlike(_BLANK_TEXT)


def finite(v: Column) -> Column:
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def decimal_value(c) -> Column:
    """Decimal text to double; null for null, blank or malformed text, infinite for numbers beyond double's range."""
    c = _col(c)
    # Most cells end in a digit and hold no blank or hex mark around it; the cast alone judges those, without a pattern.
    plain = F.right(c, F.lit(1)).between("0", "9") & (F.substring(c, 1, 1) > " ") & ~F.contains(c, F.lit("x")) & ~F.contains(c, F.lit("X"))
    return F.when(plain, c.try_cast("double")).when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("double"))


def parse_decimal(c) -> Column:
    """Decimal text to double; null for null, blank, malformed or non-finite text."""
    value = decimal_value(c)
    return F.when(finite(value), value)


def measure_problem(c, value: Column | None = None) -> Column:
    """True when a cell holds text that is neither blank nor a finite decimal.

    ``value`` is its :func:`parse_decimal`, if that is at hand.
    """
    c = _col(c)
    return (parse_decimal(c) if value is None else value).isNull() & c.isNotNull() & ~blank_text(c)


def zero_to_null(v: Column) -> Column:
    """The feed writes a missing reading as 0, so 0 counts as no value."""
    return F.when(v != 0, v)


def rescale_temperature(v: Column, above: float = RESCALE_ABOVE,
                        divisor: float = RESCALE_DIVISOR) -> Column:
    """Temperatures above ``above`` were sent in thousandths: divide once."""
    return F.when(v > above, v / divisor).otherwise(v)


def clear_flag(c, condition: str = CLEAR_SKY) -> Column:
    """1 on an exact, case-sensitive match of the condition text, else 0 (null too)."""
    return _col(c).eqNullSafe(condition).cast("int")


def parse_utc_datetime(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a TIMESTAMP_NTZ in UTC; null when malformed.

    The text is matched first so impossible dates (Feb 30) and other forms
    (bare dates) give null instead of a lenient parse.
    """
    c = _col(c)
    return F.when(c.rlike(_DATETIME_TEXT), c.try_cast("timestamp_ntz"))
