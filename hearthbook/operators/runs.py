"""Group ordered rows into consecutive runs (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

LagAccessor = Callable[[str], Column]


def group_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    continues_run: Callable[[LagAccessor], Column],
) -> GroupedData:
    """Group each key's rows into maximal runs, starting a new run wherever ``continues_run`` is false or null.

    ``continues_run`` receives a function that returns a column's value from the previous row. Each key is
    sorted in a single task, so aggregate to one row per period first to bound the partition size.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    is_continuation = continues_run(lambda column: F.lag(column).over(window))
    flagged_df = df.withColumn("starts_run", ~F.coalesce(is_continuation, F.lit(False)))
    numbered_df = flagged_df.withColumn("run_no", F.count_if("starts_run").over(window))
    return numbered_df.groupBy(*keys, "run_no")
