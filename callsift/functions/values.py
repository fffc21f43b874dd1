"""Column helpers shared by features and reports."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_CALL_SECONDS = 15


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator, so predicate pushdown cannot cause it to be re-evaluated."""
    return F.explode(F.array(expr))


def is_not_true(condition: Column) -> Column:
    """Return true where ``condition`` is false or null."""
    return ~condition.eqNullSafe(True)


def is_finite(number: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(number) < float("inf")


def is_present(col_name: str, data_type: str) -> Column:
    """Return true unless the value is null, an empty string, NaN or infinite. Null input may return null."""
    if data_type == "string":
        return F.col(col_name) != ""
    return (
        is_finite(col_name)
        if data_type in ("double", "float")
        else F.isnotnull(col_name)
    )


def is_short_call(duration: Column) -> Column:
    return duration <= SHORT_CALL_SECONDS


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the group's rows matching ``where``, returning 0 instead of null if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def probability_bin(probability: Column, num_bins: int) -> Column:
    """Return the zero-based index among ``num_bins`` equal-width bins over [0, 1]. The last bin includes 1."""
    return F.least(F.floor(probability * num_bins), F.lit(num_bins - 1)).cast("int")


def format_percent(fraction: Column, decimals: int) -> Column:
    """Format a fraction as a percentage such as ``97.50%``, using half-even rounding."""
    percent = F.bround(fraction * 100, decimals).cast(f"decimal(18, {decimals})")
    return F.concat(percent.cast("string"), F.lit("%"))
