"""Binary search over sorted array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_at_most(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements less than or equal to `value` using binary search.

    The array must be sorted in ascending order and contain at most `max_size` elements.
    """
    strides = [1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        probe = index + stride
        return F.when(F.try_element_at(sorted_array, probe) <= value, probe).otherwise(
            index
        )

    return F.aggregate(F.lit(strides), F.lit(0), advance)
