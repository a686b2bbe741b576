"""Money conversions between typed text, whole units and micro-units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cedolino.config import MICRO
from cedolino.functions.text import strip

# An optional sign, digits, and optionally a dot followed by more digits.
_NUMBER = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?\z"


def to_micro(text: Column) -> Column:
    """Whole-unit text to exact micro-units, truncated toward zero.

    The decimal digits are shifted as text, so no binary rounding happens:
    ``'2.01'`` gives 2,010,000 and ``'0.0000009'`` gives 0.  Surrounding white
    space is ignored.  Anything that is not a plain decimal number (comma
    decimals, exponents, words, empty) or that does not fit a bigint is null.
    """
    t = strip(text)
    sign = F.regexp_extract(t, _NUMBER, 1)
    whole = F.regexp_extract(t, _NUMBER, 2)
    frac = F.regexp_extract(t, _NUMBER, 3)
    # rpad both pads and cuts to six digits: that is the truncation.
    digits = F.concat(sign, whole, F.rpad(frac, 6, "0"))
    return F.when(t.rlike(_NUMBER), digits.try_cast("bigint"))


def from_micro(micro: Column) -> Column:
    """Micro-units to whole units as an exact decimal, for display."""
    return micro.cast("decimal(38,0)") / F.lit(MICRO)
