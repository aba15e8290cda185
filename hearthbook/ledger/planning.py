"""Budget allocation for the next month, and gap-filled monthly calendars."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.dates import trailing_months
from hearthbook.functions.money import clamp_to_min_cent, coalesce_zero
from hearthbook.ledger.balances import HISTORY_MONTHS
from hearthbook.operators.lookup import lookup_join

# Share of monthly income allocated to each spending group, keyed by group name.
BUDGET_SHARES = {
    "Eating": Decimal("0.14"),
    "Getting Around": Decimal("0.06"),
    "Retail": Decimal("0.08"),
    "Leisure": Decimal("0.04"),
}


def allocate_budgets(
    cashflow: DataFrame,
    categories: DataFrame,
    shares: Mapping[str, Decimal] = BUDGET_SHARES,
    adjustment: Column | Decimal = Decimal(1),
) -> DataFrame:
    """Compute the following month's limit per user and group: income x share x adjustment, at least 0.01.

    ``adjustment`` is a constant, or an expression over the columns of ``cashflow``.
    """
    share_structs = [
        F.struct(F.lit(name).alias("category_name"), F.lit(shares[name]).alias("share"))
        for name in shares
    ]
    with_shares = cashflow.select("*", F.inline(F.array(*share_structs)))
    groups = categories.filter(F.isnull("parent_category_id")).select(
        "category_name", "category_id"
    )
    return lookup_join(
        with_shares, groups, ["category_name"], spread_by="user_id"
    ).select(
        "user_id",
        F.add_months("txn_month", 1).alias("period_month"),
        F.col("category_id").alias("group_id"),
        F.col("total_income").alias("income"),
        clamp_to_min_cent(F.col("total_income") * F.col("share") * adjustment).alias(
            "limit_amount"
        ),
    )


def month_spine(
    entities: DataFrame, last_month: Column, months: int = HISTORY_MONTHS
) -> DataFrame:
    """Explode each row into one row per month up to ``last_month``, numbered from 1 for the oldest."""
    exploded = entities.select(
        "*",
        F.posexplode(trailing_months(last_month, months)).alias("place", "month_start"),
    )
    return exploded.select(
        *entities.columns,
        "month_start",
        F.last_day("month_start").alias("month_end"),
        (F.col("place") + 1).alias("month_no"),
    )


def cashflow_calendar(
    users: DataFrame,
    cashflow: DataFrame,
    last_month: Column,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Return net cashflow per user and month, filling inactive months with 0.00 so that charts have no gaps."""
    spine = month_spine(users.select("user_id"), last_month, months)
    active_months = cashflow.select(
        "user_id", F.col("txn_month").alias("month_start"), "net_cashflow"
    )
    return spine.join(active_months, ["user_id", "month_start"], "left").select(
        *spine.columns,
        F.isnotnull("net_cashflow").alias("has_activity"),
        coalesce_zero("net_cashflow").alias("net_cashflow"),
    )
