from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearthbook.ledger import holdings, planning, sql
from hearthbook.marts.staging import (
    stage_balances,
    stage_categories,
    stage_transactions,
)
from tests.household import MAY
from tests.support import index_by_key, make_source_df


def test_prices_compound_from_opening_positions_without_rounding(spark):
    rows = [
        (
            1,
            41,
            "AAA",
            "etf",
            Decimal(3),
            Decimal("100.00"),
            Decimal(1),
            date(2024, 1, 15),
        ),
        (
            2,
            41,
            "GIFT",
            "etf",
            Decimal(1),
            Decimal("0.00"),
            Decimal(1),
            date(2024, 1, 15),
        ),
        (
            3,
            41,
            "SOLD",
            "etf",
            Decimal(0),
            Decimal("5.00"),
            Decimal(0),
            date(2024, 1, 15),
        ),
        (
            4,
            41,
            "LATER",
            "etf",
            Decimal(1),
            Decimal("5.00"),
            Decimal(5),
            date(2024, 2, 29),
        ),
    ]
    factors = [
        (holding_id, step, factor)
        for holding_id in range(1, 5)
        for step, factor in [(2, 0.5), (1, 1.004)]
    ]
    valuations_df = holdings.value_holdings(
        holdings.opening_positions(make_source_df(spark, "holdings", rows)),
        spark.createDataFrame(factors, "holding_id long, step int, factor double"),
    )
    valuations = index_by_key(valuations_df, "holding_id", "step")
    assert {
        key: (str(row["valued_at"]), str(row["market_value"]))
        for key, row in valuations.items()
    } == {
        (1, 1): ("2024-02-29", "100.40"),
        (1, 2): ("2024-03-31", "50.20"),
        (2, 1): ("2024-02-29", "0.01"),
        (2, 2): ("2024-03-31", "0.01"),
    }
    assert valuations[1, 2]["price"] == pytest.approx(100 / 3 * 1.004 * 0.5)
    assert [valuations[key]["cost_basis"] for key in [(1, 2), (2, 2)]] == [
        100,
        Decimal("0.01"),
    ]


def test_budget_limits_use_half_even_rounding(spark):
    incomes = [(1, "0.75", "1"), (2, "1.25", "1"), (3, "0", "1"), (4, "1000", "1.105")]
    cashflow_df = spark.createDataFrame(
        [
            (user_id, MAY, Decimal(income), Decimal(factor))
            for user_id, income, factor in incomes
        ],
        "user_id long, txn_month date, total_income decimal(22,2), factor decimal(4,3)",
    )
    categories_df = stage_categories(
        make_source_df(spark, "categories", [(1, "Eating", None, "expense")])
    )
    budgets_df = planning.allocate_budgets(
        cashflow_df, categories_df, adjustment=F.col("factor")
    ).orderBy("user_id")
    assert [str(row.limit_amount) for row in budgets_df.collect()] == [
        "0.10",
        "0.18",
        "0.01",
        "154.70",
    ]
