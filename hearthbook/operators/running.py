"""Running totals over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.operators.oversized import ROWS_PER_TASK, split_by_group_size
from hearthbook.sources.scratch import materialize


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value_col`` within each group, including the current row.

    Regular groups use a single window. Oversized groups are split into sorted chunks, and each chunk's running
    total is offset by the subtotals of the preceding chunks. ``group_cols`` must not contain nulls, and
    ``order_cols`` must have no ties. ``df`` is read more than once, so it should be materialized.
    """
    regular_df, oversized_df, _ = split_by_group_size(
        df, group_cols, rows_per_task, spread_by=order_cols[-1]
    )
    totals_df = regular_df.withColumn(
        output_col, _cumulative_sum(value_col, group_cols, order_cols)
    )
    if oversized_df is None:
        return totals_df

    chunks_df = _split_into_sorted_chunks(
        oversized_df, [*group_cols, *order_cols], rows_per_task
    )
    chunk_cols = [*group_cols, "piece_no"]
    subtotals_df = chunks_df.groupBy(*chunk_cols).agg(
        F.sum(value_col).alias("subtotal")
    )
    chunk_offset = _cumulative_sum("subtotal", group_cols, ["piece_no"]) - F.col(
        "subtotal"
    )
    with_offsets_df = chunks_df.join(
        subtotals_df.select(*chunk_cols, chunk_offset.alias("before")), chunk_cols
    )
    running_total = (
        F.col("before") + _cumulative_sum(value_col, chunk_cols, order_cols)
    ).cast(totals_df.schema[output_col].dataType)
    return totals_df.unionByName(
        with_offsets_df.select(*df.columns, running_total.alias(output_col))
    )


def _cumulative_sum(
    value_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window)


def _split_into_sorted_chunks(
    df: DataFrame, order_cols: Sequence[str], chunk_size: int
) -> DataFrame:
    """Sort globally and assign an increasing ``piece_no`` to each chunk of at most ``chunk_size`` rows.

    The sort's partition bounds are sampled, so the result is materialized to keep chunk IDs stable across reads.
    """
    chunk_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(chunk_size)
    )
    return materialize(
        df.orderBy(*order_cols).withColumn("piece_no", chunk_id), "pieces"
    )
