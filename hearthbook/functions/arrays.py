"""Helpers for building ordered arrays and handling null arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_ordered_list(
    element: Column, order_by: Sequence[Column | str], where: Column | None = None
) -> Column:
    """Aggregate elements, including nulls, into an array sorted ascending by ``order_by``.

    The array must fit in a single row, so only use this on groups bounded by the calendar or the taxonomy.
    """
    entry = F.struct(F.struct(*order_by).alias("position"), element.alias("element"))
    filtered_entry = entry if where is None else F.when(where, entry)
    return F.sort_array(F.collect_list(filtered_entry))["element"]


def coalesce_empty_array(array_col: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array_col, F.array())
