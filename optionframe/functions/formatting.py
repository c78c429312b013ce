"""Fixed-decimal text of doubles, rounded on their exact binary value.

``format_string('%.4f')`` rounds the shortest decimal text of a double half
up, so 0.38005 (stored as 0.38004999...) becomes 0.3801.  Files read by other
tools carry the rounding of the exact binary value instead (0.3800), which
is what this module produces, with built-in column arithmetic only.

The exact product x * 10^d equals p + e, p its rounded double and e the
error, found with Dekker's (1971) two-product and Veltkamp's split.  The
nearest integer to p is the answer unless p lies exactly halfway between two
integers; then the sign of e decides, and a true tie (e = 0) goes to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from optionframe.functions.parsing import is_finite

_SPLITTER = 134217729.0   # 2^27 + 1, Veltkamp's splitting constant for doubles


def _split(a: Column):
    c = F.lit(_SPLITTER) * a
    hi = c - (c - a)
    return hi, a - hi


def scaled_integer(x: Column, decimals: int) -> Column:
    """x * 10^decimals rounded to the nearest integer on the exact value."""
    scale = float(10 ** decimals)
    p = x * F.lit(scale)
    x_hi, x_lo = _split(x)
    s_hi = float(_SPLITTER * scale - (_SPLITTER * scale - scale))
    s_lo = scale - s_hi
    err = ((x_hi * F.lit(s_hi) - p) + x_hi * F.lit(s_lo) + x_lo * F.lit(s_hi)) + x_lo * F.lit(s_lo)
    low = F.floor(p)
    halfway = (p - low) == F.lit(0.5)
    even_up = F.pmod(low, F.lit(2)) == 1
    tie = (F.when(err > 0, low + 1).when(err < 0, low)
           .otherwise(F.when(even_up, low + 1).otherwise(low)))
    return F.when(halfway, tie).otherwise(F.rint(p).cast("long"))


def fixed(x: Column, decimals: int) -> Column:
    """Text with exactly ``decimals`` decimals; NULL when x is NULL, NaN or infinite."""
    k = scaled_integer(x, decimals)
    magnitude = F.abs(k)
    unit = 10 ** decimals
    whole = (magnitude / F.lit(unit)).cast("long").cast("string")
    # The text of the double carries the sign bit, so -0.0 keeps its sign.
    sign = F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    if decimals == 0:
        text = F.concat(sign, whole)
    else:
        frac = F.lpad(F.pmod(magnitude, F.lit(unit)).cast("string"), decimals, "0")
        text = F.concat(sign, whole, F.lit("."), frac)
    return F.when(is_finite(x), text)
