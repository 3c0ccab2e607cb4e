"""Small arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# `monotonically_increasing_id` stores the row index within a partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0, which is also the stores' sentinel for an unknown timestamp."""
    return F.coalesce(number, F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero and avoiding the floating-point precision loss of `/`."""
    return F.call_function("div", dividend, F.lit(divisor))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
