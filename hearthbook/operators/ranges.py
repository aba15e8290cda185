"""ID range utilities for data skipping and balanced range partitioning."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32
SAMPLE_PER_RANGE = 1_000


def build_range_filter(df: DataFrame, column: str) -> Column | None:
    """Build a predicate of a few narrow ranges covering every ID in ``column``, or None if there are no IDs.

    Unlike a join, the predicate can use min/max statistics to skip files when the data is sorted by ID.
    ``df`` is scanned twice, so it should be materialized.
    """
    min_id, max_id = df.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return None
    bucket = F.call_function(
        "div", F.col(column), F.lit((max_id - min_id) // MAX_RANGES + 1)
    )
    ranges = df.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    return reduce(
        operator.or_, [F.col(column).between(low, high) for _, low, high in ranges]
    )


@dataclass(frozen=True)
class EvenRanges:
    """Contiguous ranges covering all IDs, split at the ascending ``bounds``.

    ``repartitionByRange`` evaluates its entire input twice, once just to sample the bounds. These bounds are
    computed from a single ID column and can be reused across tables.
    """

    bounds: Sequence[float] = ()

    @classmethod
    def of(cls, ids_df: DataFrame, num_ranges: int) -> "EvenRanges":
        """Build up to ``num_ranges`` ranges with roughly equal ID counts, using sampled quantiles.

        ``ids_df`` should be a materialized, single-column DataFrame.
        """
        if num_ranges <= 1:
            return cls()
        sample_df = ids_df.sample(
            min(SAMPLE_PER_RANGE * num_ranges / max(ids_df.count(), 1), 1.0), seed=1
        )
        quantiles = sample_df.approxQuantile(
            ids_df.columns[0],
            [i / num_ranges for i in range(1, num_ranges)],
            0.01 / num_ranges,
        )
        # A quantile is the last ID in its range, whereas a bound is the inclusive start of the next range.
        return cls(
            sorted({math.nextafter(quantile, math.inf) for quantile in quantiles})
        )

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def numbered(self, df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        """Add the zero-based index of the range containing each row's ID. Null IDs map to range 0."""
        if not self.bounds:
            return df.withColumn(output_col, F.lit(0))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.bounds, math.inf],
            inputCol=id_col,
            outputCol=output_col,
        )
        return bucketizer.transform(df).withColumn(
            output_col, F.coalesce(F.col(output_col).cast("int"), F.lit(0))
        )
