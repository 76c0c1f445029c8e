"""Reading landed number texts.

Landed values are text.  A value is readable when, after removing leading and
trailing U+0020 spaces, it is a plain decimal number (optional sign, digits
with an optional fraction, optional exponent).  Empty text, ``N/A``, ``NaN``,
infinities and anything else read as null.  Values are read as exact decimals,
so rounding to a fixed number of places is exact half-up rounding of the text
rather than of its nearest binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation accepted as a number (after trimming spaces).
# (``\z`` is the absolute end of the text, so a trailing newline is unreadable.)
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Exact intermediate type: 20 integer digits and 18 decimals.
EXACT_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs stay)."""
    return F.trim(_col(c))


def _plain(text: Column) -> Column:
    """True when the text holds only spaces and characters of decimal numbers."""
    return ~text.rlike("[^ 0-9.eE+-]")


def _exact(text: Column) -> Column:
    """A plain text as an exact decimal; decimals beyond the type's are cut off,
    not rounded, so that a later rounding sees the digits as they were written."""
    cut = F.regexp_replace(text, r"^( *[+-]?[0-9]*[.][0-9]{18})[0-9]+( *)\z", "$1")
    return F.when(F.octet_length(text) > 20, cut.try_cast(EXACT_DECIMAL)).otherwise(text.try_cast(EXACT_DECIMAL))


def _large(text: Column) -> Column:
    """A plain text beyond the exact type's range, as a finite double."""
    value = text.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def is_readable(text: Column | str) -> Column:
    """True when the text reads as a finite decimal number; false otherwise."""
    t = _col(text)
    return F.coalesce(_plain(t) & (F.abs(t.try_cast("double")) < float("inf")), F.lit(False))


def parse_decimal(text: Column | str) -> Column:
    """The text as an exact decimal, or null when it is unreadable or too large.

    Equivalent to matching ``DECIMAL_PATTERN`` and casting: the text is first
    searched for any character that no number has, and over those that are left
    the decimal cast, which passes over outer spaces, accepts exactly the
    pattern's language (sign, digits with an optional point, optional exponent).
    """
    t = _col(text)
    return F.when(_plain(t), _exact(t))


def parse_rank(text: Column | str) -> Column:
    """The number truncated toward zero to a 32-bit integer (null if unreadable
    or out of range)."""
    return parse_decimal(text).try_cast("int")


def parse_measure(text: Column | str, scale: int = 3) -> Column:
    """The number rounded half-up to ``scale`` decimals, as a double."""
    t = _col(text)
    return F.when(_plain(t), F.coalesce(F.round(_exact(t), scale).cast("double"), _large(t)))


def parse_measures(texts: list[str], scale: int = 3) -> Column:
    """``parse_measure`` of several columns, as one array in their order.

    The rule is stated once and applied to each text. Written out per column, it
    makes the generated code of a stage too large for the JVM to compile, and the
    stage several times slower.
    """
    return F.transform(F.array(*[F.col(t) for t in texts]), lambda t: parse_measure(t, scale))


def is_padded(text: Column | str) -> Column:
    """True when the text has a leading or trailing U+0020 space."""
    c = _col(text)
    return c.startswith(" ") | c.endswith(" ")
