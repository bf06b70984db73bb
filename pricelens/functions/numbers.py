"""Column expressions that parse prices, clean numbers and compute exact fractions of a count."""

import math
import sys
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal with an optional exponent, or infinity. A plain cast would also accept 2.5d, 0x1p3 and NaN.
NUMBER_PATTERN = r"\A *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(?:inity)?)) *+\z"


def is_number(text: Column) -> Column:
    """Check whether the text is a valid price. Accepts zero, negatives and infinities; rejects ``$3`` and ``1,000``."""
    return text.rlike(NUMBER_PATTERN)


def to_number(text: Column) -> Column:
    """Parse a price as a double, or return null if it is invalid."""
    return F.when(is_number(text), text.try_cast("double"))


def is_present(number: Column) -> Column:
    """Check that a number is neither null nor NaN, which Spark would sort above infinity."""
    return number.isNotNull() & ~F.isnan(number)


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and both infinities with null."""
    value = number.try_cast("double")
    return F.when(F.abs(value) < math.inf, value)


def clamp_to_finite(number: Column) -> Column:
    """Clamp infinities to the finite double range and replace NaN with 0."""
    return F.greatest(
        F.least(F.nanvl(number, F.lit(0.0)), F.lit(sys.float_info.max)),
        F.lit(-sys.float_info.max),
    )


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Compute ``max(1, ceil(count * fraction))`` in integer arithmetic: 7% of 100 is 7, where doubles give 8."""
    ratio = Fraction(fraction).limit_denominator(10**9)
    scaled = count.cast("decimal(20,0)") * ratio.numerator + (ratio.denominator - 1)
    return F.greatest(
        F.call_function("div", scaled, F.lit(ratio.denominator)), F.lit(1)
    )
