"""Separate oversized groups from groups that fit in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.scratch import materialize

ROWS_PER_TASK = 100_000


class GroupSizeSplit(NamedTuple):
    """Rows of regular groups, rows of oversized groups (None if there are none), and the total row count."""

    ordinary: DataFrame
    oversized: DataFrame | None
    row_count: int


def split_by_group_size(
    df: DataFrame, group_cols: Sequence[str], max_rows: int, *, spread_by: str
) -> GroupSizeSplit:
    """Eagerly count the rows in each group and split out groups with more than ``max_rows`` rows."""
    group_sizes_df = df.groupBy(*group_cols).count()
    row_count, max_group_size = (
        value or 0
        for value in group_sizes_df.agg(F.sum("count"), F.max("count")).first()
    )
    if max_group_size <= max_rows:
        return GroupSizeSplit(df, None, row_count)
    oversized_keys_df = materialize(
        group_sizes_df.filter(F.col("count") > max_rows).select(*group_cols),
        "large-groups",
    )
    regular_df = lookup_join(
        df, oversized_keys_df, group_cols, spread_by=spread_by, how="anti"
    )
    oversized_df = lookup_join(
        df, oversized_keys_df, group_cols, spread_by=spread_by, how="semi"
    )
    return GroupSizeSplit(
        regular_df.select(*df.columns), oversized_df.select(*df.columns), row_count
    )
