"""Order statistics and exact power sums as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact type for sums of squares of 64-bit values; 38 digits cannot wrap for
#: any realistic count of 64-bit terms.
EXACT_SUM_TYPE = "decimal(38,0)"


def upper_median(values: Column) -> Column:
    """Element ``n div 2`` (zero-based) of the ascending ``values`` array.

    This is the upper median, never an average of two middle values: for
    ``1, 2, 3, 10`` it is 3.  NULL for an empty or NULL array.
    """
    sorted_values = F.array_sort(values)
    return F.try_element_at(sorted_values, (F.floor(F.size(sorted_values) / 2) + 1).cast("int"))


def exact_square(x: Column) -> Column:
    """``x * x`` in DECIMAL(38,0), so that squares of counts above 3e9 do not
    wrap."""
    d = x.cast(EXACT_SUM_TYPE)
    return d * d


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as DOUBLE, NULL when the denominator is 0
    or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
