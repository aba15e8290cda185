"""Fixed-bucket histograms: a few counters per group that can be merged across tasks, batches and windows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def cumulative_counts(value: Column, bounds: Sequence[float]) -> Column:
    """Aggregate values into an array of counts at or below each bound, followed by the total count."""
    return F.array(*[F.count_if(value <= bound) for bound in bounds], F.count("*"))


def merge_histograms(counts: Column, bounds: Sequence[float]) -> Column:
    """Aggregate histograms from :func:`cumulative_counts` by summing them element-wise."""
    return F.array(*[F.sum(counts[index]) for index in range(len(bounds) + 1)])


def histogram_percentile(
    counts: Column, bounds: Sequence[float], percent: int
) -> Column:
    """Estimate a percentile by linear interpolation within its bucket.

    The first bucket starts at 0, and a percentile beyond the last bound is reported as that bound.
    Ranks are scaled by 100 to stay integers, so a rank exactly on a bucket's upper bound stays in that bucket.
    """
    edges = F.lit([0.0, *map(float, bounds)])
    rank = counts[len(bounds)] * percent
    bucket = F.size(F.filter(counts, lambda count: count * 100 < rank))
    count_below = F.coalesce(F.get(counts, bucket - 1), F.lit(0))
    bucket_count = F.get(counts, bucket) - count_below
    lower = F.get(edges, bucket)
    upper = F.get(edges, bucket + 1)
    return F.coalesce(
        lower
        + (upper - lower) * F.try_divide(rank - count_below * 100, bucket_count * 100),
        lower,
    )
