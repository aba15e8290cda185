from itertools import product

from hearthbook.operators.repeats import surplus_rows
from hearthbook.quality.checks import Grain, Unique, run_checks
from tests.support import capture_plans


def test_duplicate_counts_are_exact_for_null_and_boundary_ids(spark):
    distinct_rows = list(
        product(
            [None, -(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**63 - 1], ["a", None]
        )
    )
    for duplicates in ([], [(None, None), (63, "a"), (63, "a"), (-1, None)]):
        df = spark.createDataFrame(distinct_rows + duplicates, "id long, tag string")
        assert sum(row.n for row in surplus_rows(df, ["tag", "id"]).collect()) == len(
            duplicates
        )
        report = run_checks(
            {"t": df}, [Grain("t", "id,tag"), Unique("t", "id"), Unique("t", "tag")]
        )
        assert [result.failures for result in report.results] == [
            len(set(duplicates)),
            11,
            1,
        ]


def test_unique_key_check_shuffles_bitmaps_instead_of_individual_keys(spark):
    with capture_plans(spark) as plans:
        assert run_checks(
            {"t": spark.range(1_000).selectExpr("id - 500 AS key")},
            [Unique("t", "key")],
        ).passed
    (plan,) = plans
    assert "hashpartitioning(key" not in plan and "partial_bit_or" in plan
