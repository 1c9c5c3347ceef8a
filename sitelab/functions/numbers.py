"""Numbers stored as text: parsing, significant figures, grouping and display.

Results, limits, uncertainties and coordinates arrive as text because the text
carries the precision a lab reported.  These helpers turn such text into
numbers only when it is a plain decimal, and format numbers back into text
without scientific notation.  All are built-in expressions (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optionally a point followed by digits.
PLAIN_SIGNED = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# The same without a plus sign, for checks that only allow a leading minus.
PLAIN_MINUS = r"^-?[0-9]+(\.[0-9]+)?$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_plain_number(col: str | Column, pattern: str = PLAIN_SIGNED) -> Column:
    """True when the trimmed text is a plain decimal; NULL text gives NULL."""
    return F.trim(_c(col)).rlike(pattern)


def text_to_number(col: str | Column, pattern: str = PLAIN_SIGNED) -> Column:
    """The text as a double when it is a plain decimal, else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(pattern), t.try_cast("double"))


def significant_figures(col: str | Column) -> Column:
    """Significant figures of a plain-number text, NULL for any other text.

    Sign and leading zeros do not count; trailing zeros count only when the
    text has a decimal point; a zero has one figure.
    """
    t = F.trim(_c(col))
    unsigned = F.regexp_replace(t, r"^[+-]", "")
    digits = F.regexp_replace(unsigned, r"\.", "")
    no_lead = F.regexp_replace(digits, r"^0+", "")
    counted = F.when(F.instr(unsigned, ".") > 0, no_lead).otherwise(F.regexp_replace(no_lead, r"0+$", ""))
    figures = F.greatest(F.length(counted), F.lit(1))
    return F.when(t.rlike(PLAIN_SIGNED), figures.cast("int"))


def round_to_figures(value: str | Column, figures: str | Column) -> Column:
    """Round a double to ``figures`` significant figures, half away from zero.

    The tie is decided on the value's shortest decimal form, so 0.0125 to two
    figures gives 0.013 and 1.005 to three gives 1.01.  ``printf`` with a
    computed ``%.Nf`` pattern does that rounding; a negative scale (rounding
    to tens, hundreds, ...) first shifts the value by a power of ten.  One
    small expression, so it stays inside whole-stage code generation.
    """
    v, n = _c(value), _c(figures)
    scale = (n - 1 - F.floor(F.log10(F.abs(v)))).cast("int")
    shift = F.when(scale < 0, F.pow(F.lit(10.0), -scale)).otherwise(F.lit(1.0))
    pattern = F.concat(F.lit("%."), F.greatest(scale, F.lit(0)).cast("string"), F.lit("f"))
    rounded = F.printf(pattern, v / shift).cast("double") * shift
    return F.when(v.isNull() | n.isNull(), v).when(v == 0, F.lit(0.0)).otherwise(rounded)


def group_thousands(col: str | Column) -> Column:
    """Insert a comma every three integer digits of a plain-number text.

    Decimals are kept as written; NULL stays NULL; other texts are returned
    unchanged.
    """
    raw = _c(col)
    t = F.trim(raw)
    sign = F.regexp_extract(t, r"^(-?)", 1)
    integer = F.regexp_extract(t, r"^-?([0-9]+)", 1)
    fraction = F.regexp_extract(t, r"^-?[0-9]+(\.[0-9]+)?$", 1)
    grouped = F.regexp_replace(integer, r"([0-9])(?=([0-9]{3})+$)", "$1,")
    return F.when(t.rlike(PLAIN_MINUS), F.concat(sign, grouped, fraction)).otherwise(raw)


def decimal_text(col: str | Column, max_decimals: int = 6) -> Column:
    """A number as plain decimal text: at most ``max_decimals`` decimals,
    trailing zeros and a trailing point cut, never an exponent."""
    dec = _c(col).try_cast(f"decimal(38,{max_decimals})")
    s = dec.cast("string")
    if max_decimals > 0:
        s = F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")
    return s
