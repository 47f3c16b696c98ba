"""Text comparison and strict text-to-number conversion as column expressions.

Names are compared the way the dashboard groups them: equal when they
differ only by case or accents (Unicode collation at primary strength),
while white space stays significant.  Spark's ``UNICODE_CI_AI`` collation
is that comparison, evaluated on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode collation at primary strength: case and accents are ignored.
NAME_COLLATION = "UNICODE_CI_AI"
BINARY_COLLATION = "UTF8_BINARY"

# White space characters removed from both ends of a field: the Unicode
# white space characters plus the four ASCII separators 0x1C-0x1F, the set
# Python's str.strip() removes.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# An optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: sign, digits with an optional point and fraction, exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str) -> Column:
    """The name under the case- and accent-insensitive collation."""
    return F.collate(_col(c), NAME_COLLATION)


def binary(c: Column | str) -> Column:
    """The value under plain code-point comparison."""
    return F.collate(_col(c), BINARY_COLLATION)


def names_equal(c: Column | str, label: str) -> Column:
    """True when ``c`` equals ``label`` ignoring case and accents."""
    return name_key(c) == F.lit(label)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def text_flag(c: Column | str) -> Column:
    """1 when the stripped, lower-cased text is ``true``, else 0 (null too)."""
    return F.when(F.lower(strip_ws(c)) == F.lit("true"), F.lit(1)).otherwise(F.lit(0))


def strict_long(c: Column | str) -> Column:
    """An optional sign and ASCII digits, white space around; else null."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def strict_int(c: Column | str) -> Column:
    """Like :func:`strict_long`, null as well when outside the int range."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def strict_double(c: Column | str) -> Column:
    """A finite decimal number, white space around; else null.

    NaN, infinity, text such as ``12,5`` and an overflowing exponent fail.
    """
    s = strip_ws(c)
    d = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)
