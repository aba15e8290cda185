from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from hearthbook.functions import dates, money
from hearthbook.functions.text import fill_template, strip_whitespace
from tests.support import records, parse_utc


def evaluate(spark, column):
    return records(spark.range(1).select(column.alias("value")))[0]["value"]


@pytest.mark.parametrize("scale", [1, 2])
def test_exact_ratio_avoids_double_rounding(spark, scale):
    rng = Random(1)
    pairs = [
        ("100.00", "20001"),
        ("5750", "200"),
        ("-0.05", "10"),
        ("0.05", "-10"),
        ("9" * 17, "0.01"),
        ("1", "0"),
    ]
    pairs += [
        (f"{rng.randint(-(10**9), 10**9)}e-2", f"{rng.randint(1, 4_000)}e-2")
        for _ in range(2_000)
    ]
    df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(22,2), b decimal(22,2)",
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        for a, b, ratio in df.withColumn(
            "ratio", money.exact_ratio(F.col("a"), F.col("b"), scale)
        ).collect():
            assert ratio == ((a / b).quantize(Decimal(10) ** -scale) if b else None)


@pytest.mark.parametrize(
    ("amount", "expected"),
    [
        ("-3", "0.01"),
        ("0.004", "0.01"),
        ("0.125", "0.12"),
        ("0.135", "0.14"),
        (None, "None"),
    ],
)
def test_clamp_to_min_cent(spark, amount, expected):
    assert (
        str(
            evaluate(spark, money.clamp_to_min_cent(F.lit(amount).cast("decimal(9,3)")))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("spend", "status"),
    [
        ("89.99", "under"),
        ("90", "near"),
        ("100", "near"),
        ("100.01", "over"),
        (None, "under"),
    ],
)
def test_budget_status(spark, spend, status):
    assert (
        evaluate(
            spark,
            money.budget_status(money.as_money(F.lit(spend)), F.lit(Decimal(100))),
        )
        == status
    )


@pytest.mark.parametrize(
    "time",
    ["2024-02-29T23:59:59.999999", "2024-03-01T00:00:00", "1969-12-31T23:59:59.5"],
)
def test_date_functions_use_utc_regardless_of_session_timezone(spark, time):
    timestamp = parse_utc(time)
    assert evaluate(spark, dates.utc_date(F.lit(timestamp))) == timestamp.date()
    month_start = timestamp.date().replace(day=1)
    assert evaluate(
        spark, dates.utc_midnight(dates.utc_month(F.lit(timestamp)))
    ) == parse_utc(month_start.isoformat())


def test_fill_template_treats_values_as_literals(spark):
    rendered_col = fill_template(
        "{{{a}}} 100% {b}", {"a": F.lit("{b} %s \\1"), "b": F.lit("$0")}
    )
    assert evaluate(spark, rendered_col) == "{{b} %s \\1} 100% $0"
    with pytest.raises(ValueError, match="email"):
        fill_template("{email}", {"facts": F.lit("")})


def test_strip_whitespace_handles_unicode(spark):
    text = "\u3000\x1f\xa0\x85 a \u200b\u2028\n"
    assert evaluate(spark, strip_whitespace(F.lit(text))) == text.strip()
