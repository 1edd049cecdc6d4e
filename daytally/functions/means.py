"""Mean hours with rounding that is independent of summation order.

Hours such as 545/60 aren't exactly representable as doubles, so a naive average that should be 1.85 can round either
way. Minutes are exact, so these aggregates convert hours back to minutes, sum them and divide once.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

FLOAT_TOLERANCE = 1e-9


def minutes_sql(hours: str) -> str:
    """Build SQL that converts `hours` back to minutes, removing the floating-point error from dividing by 60."""
    return f"round({hours} * 60, 9)"


def rounded_hours_sql(total_minutes: str, days: str) -> str:
    """Build SQL for hours per day, rounded half up to one decimal place. The result is null if `days` is zero."""
    return f"round(try_divide(round({total_minutes}, 6), 60 * {days}), 1)"


def rounded_mean_sql(hours: str) -> str:
    """Build a SQL aggregate for the exact mean of non-null `hours`, rounded half up to one decimal place."""
    return rounded_hours_sql(f"sum({minutes_sql(hours)})", f"count({hours})")


def rounded_mean(hours: str) -> Column:
    """Return `rounded_mean_sql` as a Column aliased to the input column name."""
    return F.expr(rounded_mean_sql(hours)).alias(hours)


def zero_within_tolerance(difference: Column) -> Column:
    """Return 0 if `difference` is within floating-point tolerance, otherwise `difference`."""
    return F.when(F.abs(difference) <= FLOAT_TOLERANCE, 0.0).otherwise(difference)


def share_within(value_col: str, *keys: str) -> Column:
    """Divide `value_col` by its sum over rows with the same `keys`. For aggregated tables with few rows per key."""
    return F.col(value_col) / F.sum(value_col).over(Window.partitionBy(*keys))
