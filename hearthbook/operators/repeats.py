"""Detect duplicate keys without shuffling one row per distinct key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK_BITS = 6


def surplus_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return positive counts ``n`` that sum to the number of duplicate rows, excluding the first row per key.

    Nulls compare equal. Each block of 64 consecutive values in the first bigint key column is packed into a
    bitmap, so nearby IDs are shuffled as a single row. The sum is exact regardless of the ID distribution.
    """
    keys_df = df.select(*key_cols)
    group_cols, distinct_count = keys_df.columns, F.lit(1)
    if packed_col := next(
        (name for name, dtype in keys_df.dtypes if dtype == "bigint"), None
    ):
        bit_position = F.col(packed_col).bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
        bitmap = F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
        )
        group_cols = [
            F.shiftright(name, _BLOCK_BITS) if name == packed_col else name
            for name in group_cols
        ]
        distinct_count = F.coalesce(F.bit_count(bitmap), distinct_count)
    block_counts_df = keys_df.groupBy(*group_cols).agg(
        (F.count("*") - distinct_count).alias("surplus_rows")
    )
    return block_counts_df.selectExpr("surplus_rows AS n").filter("n > 0")
