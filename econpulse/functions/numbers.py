"""Numeric expressions that handle nulls, division by zero and rounding ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from econpulse.functions import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def growth_percent(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percent change from `base` to `value`; null if either is null or `base` is 0."""
    return (F.try_divide(value, base) - 1) * 100


def sign_label(value: ColumnOrName) -> Column:
    value = as_column(value)
    return F.when(value >= 0, "non_negative").when(value < 0, "negative")


def parse_id(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a bigint; null for any other input or on overflow."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def three_decimals(value: ColumnOrName) -> Column:
    """Format a double with three decimals, rounding its exact binary value half-even.

    `bround` rounds a double's shortest decimal form, so it treats 0.0005 as a tie although the
    double is slightly larger. Splitting the value into high and low parts recovers the exact
    rounding error of the multiplication (Dekker, 1971), whose sign breaks apparent ties.
    """
    value = as_column(value)
    scaled = value * 1000
    high = value.cast("float").cast("double")
    error = (high * 1000 - scaled) + (value - high) * 1000
    adjusted = F.when(F.abs(scaled % 1) == 0.5, scaled + F.signum(error) / 4).otherwise(
        scaled
    )
    return F.when(value.isNotNull(), F.format_string("%.3f", F.rint(adjusted) / 1000))
