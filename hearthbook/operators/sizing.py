"""Choose task counts based on row counts.

Spark sizes scan and shuffle partitions by compressed bytes, which are small for narrow rows. A task that
sorts or aggregates those rows needs many times that size in memory.
"""

import math

from pyspark.sql import DataFrame

MAX_ROWS_PER_TASK = 500_000
# Add tasks for idle cores only if each task gets at least about this many rows.
MIN_ROWS_PER_TASK = 25_000


def estimate_task_count(rows: DataFrame) -> int:
    """Return a task count that keeps the average rows per task within ``MAX_ROWS_PER_TASK``.

    Triggers a count, so ``rows`` should be materialized.
    """
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / MAX_ROWS_PER_TASK),
        min(row_count // MIN_ROWS_PER_TASK, num_cores),
        1,
    )
