"""Cluster users into peer segments by spending profile, as an alternative to income bands."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.money import as_money
from hearthbook.operators.compose import create_report_df
from hearthbook.sources.published import TableSet
from hearthbook.sources.scratch import materialize

Centres = list[list[float]]


def train_segments(
    spending: DataFrame, tables: TableSet, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster users with k-means on their share of spending in each category group.

    Returns each user's ``segment`` and their ``distance`` from its mean profile. Segment sizes
    and mean profiles are published to the ``segments`` table.
    """
    profiles = materialize(_build_spending_profiles(spending), "spending-mixes")
    group_ids = sorted(
        group
        for (group,) in profiles.select(F.explode(F.map_keys("cents")))
        .distinct()
        .collect()
    )
    # Whole cents are exact as doubles, so proportional spending yields identical shares regardless of the total.
    total_cents = (F.col("total_spend") * 100).cast("double")
    shares = [F.zeroifnull(F.col("cents")[group]) / total_cents for group in group_ids]
    users = profiles.withColumn("profile", F.array(*shares).cast("array<double>"))

    centres = _fit_centres(users, num_segments, seed) if group_ids else []
    assignments = _with_nearest_centre(users, centres)
    mean_profile = F.array(
        *[F.avg(F.col("profile")[index]) for index in range(len(group_ids))]
    )
    summary = sorted(
        assignments.groupBy("segment").agg(F.count("*"), mean_profile).collect()
    )

    segment_rows = [
        (segment, size, list(zip(group_ids, mean))) for segment, size, mean in summary
    ]
    schema = "segment int, size bigint, mean_profile map<bigint,double>"
    tables.replace("segments", create_report_df(tables.spark, segment_rows, schema))
    tables.publish()

    segment_mean = F.get(_centres_literal([mean for _, _, mean in summary]), "segment")
    distance = F.sqrt(_squared_distance(segment_mean)).alias("distance")
    return assignments.select(
        "user_id", "total_spend", "main_group_id", "segment", distance
    )


def _build_spending_profiles(spending: DataFrame) -> DataFrame:
    spend = F.col("spend")
    return (
        spending.groupBy("user_id", "group_id")
        .agg(F.sum("total_spend").alias("spend"))
        .groupBy("user_id")
        .agg(
            as_money(F.sum(spend)).alias("total_spend"),
            F.min_by("group_id", F.struct(-spend, "group_id")).alias("main_group_id"),
            F.map_from_entries(
                F.collect_list(F.struct("group_id", (spend * 100).cast("double")))
            ).alias("cents"),
        )
        .filter("total_spend > 0")
    )


def _fit_centres(users: DataFrame, num_segments: int, seed: int) -> Centres:
    """Return the centres of ``num_segments`` non-empty clusters, capped at the number of distinct profiles.

    k-means can produce empty clusters. Each is reseeded with the profile farthest from its nearest centre.
    """
    vectors = users.select(array_to_vector(F.col("profile")).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=1e-6).fit(vectors)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        farthest_df = (
            _with_nearest_centre(users, centres)
            .groupBy("segment")
            .agg(F.max(F.struct("gap", "profile")))
        )
        farthest_by_segment = dict(farthest_df.collect())
        centres = [centres[segment] for segment in sorted(farthest_by_segment)]
        max_distance, profile = max(farthest_by_segment.values())
        if len(centres) == num_segments or max_distance == 0:
            return centres
        centres.append(profile)


def _with_nearest_centre(users: DataFrame, centres: Centres) -> DataFrame:
    distances_df = users.withColumn(
        "gaps", F.transform(_centres_literal(centres), _squared_distance)
    )
    min_dist = F.array_min("gaps")
    return distances_df.withColumns(
        {
            "gap": min_dist,
            "segment": (F.array_position("gaps", min_dist) - 1).cast("int"),
        }
    )


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _centres_literal(centres: Centres) -> Column:
    return F.lit(centres).cast("array<array<double>>")
