"""Deterministic arithmetic that is independent of partitioning and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName, as_column

EPSILON = 1e-9


def floor_div(number: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", number - F.pmod(number, divisor_col), divisor_col)


def to_hundredths(measure: ColumnOrName) -> Column:
    """Convert a measure to integer hundredths, the finest sensor resolution.

    Fixed-point sums and differences are as exact as decimals and as fast as integers.
    """
    return F.rint(as_column(measure).cast("double") * 100).cast("bigint")


def from_hundredths(
    number: ColumnOrName, decimal_type: str = "decimal(10,1)"
) -> Column:
    """Convert integer hundredths back to a decimal."""
    return (as_column(number).cast("decimal(18,0)") * F.expr("0.01BD")).cast(
        decimal_type
    )


def exact_ratio(numerator: Column, denominator: Column, decimal_type: str) -> Column:
    """Divide two integers, rounding once with ties away from zero. Return null on division by zero."""
    return F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    ).cast(decimal_type)


def exact_mean(summed_hundredths: Column, count: Column) -> Column:
    """Compute the mean from a sum and count, rounded to one decimal place with ties away from zero."""
    return exact_ratio(summed_hundredths, count * 100, "decimal(10,1)")


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return `left - right` as a decimal with scale 1."""
    return from_hundredths(to_hundredths(left) - to_hundredths(right))


def round_like_printf(number: ColumnOrName) -> Column:
    """Round a double's exact binary value to one decimal place, ties to even, matching C's `%.1f`.

    Spark's `bround` uses the shortest decimal representation instead and treats 0.35 (actually 0.3499...)
    as a tie. Computing 10x as 8x + 2x, two exact terms, makes the sum's rounding error recoverable.
    That error distinguishes a true tie from one introduced by floating-point rounding.
    """
    number = as_column(number)
    times_8, times_2 = number * 8, number * 2
    times_10 = times_8 + times_2
    error = times_2 - (times_10 - times_8)
    is_halfway = F.abs(times_10 - F.rint(times_10)) == 0.5
    return (
        F.rint(F.when(is_halfway, times_10 + F.signum(error) / 4).otherwise(times_10))
        / 10
    )


def snap_to_zero(number: Column) -> Column:
    """Replace values within `EPSILON` of zero with zero to remove floating-point noise."""
    return F.when(F.abs(number) < EPSILON, 0.0).otherwise(number)


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a small array without nulls, averaging the middle two values for even lengths."""
    sorted_values = F.sort_array(values)
    count = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2
