"""Payment analyses: recurring payments, duplicate charges and top merchants."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.arrays import coalesce_empty_array
from hearthbook.functions.dates import periods_since_epoch
from hearthbook.functions.money import as_money, percent_of
from hearthbook.marts.finance import is_spending
from hearthbook.operators.runs import LagAccessor, group_consecutive_rows


def recurring_payments(
    enriched: DataFrame, min_months: int = 3, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Find runs of consecutive months in which a user paid a merchant exactly once per month.

    Each amount must be within the relative ``tolerance`` of the previous month's amount.
    """

    def is_recurrence(lag: LagAccessor) -> Column:
        is_next_month = F.col("txn_month") == F.add_months(lag("txn_month"), 1)
        return is_next_month & (
            F.abs(F.col("amount") - lag("amount")) <= lag("amount") * tolerance
        )

    payment_keys = ["user_id", "merchant_id"]
    single_payments = (
        enriched.filter(
            is_spending() & (F.col("amount") > 0) & F.isnotnull("merchant_id")
        )
        .groupBy(*payment_keys, "txn_month")
        .agg(F.max("amount").alias("amount"), F.count("*").alias("payments"))
        .filter("payments = 1")
    )
    runs = group_consecutive_rows(
        single_payments, payment_keys, "txn_month", is_recurrence
    ).agg(
        F.min("txn_month").alias("first_month"),
        F.max("txn_month").alias("last_month"),
        F.count("*").cast("int").alias("month_count"),
        as_money(F.sum("amount")).alias("total_paid"),
        F.max_by("amount", "txn_month").alias("last_amount"),
    )
    return runs.filter(F.col("month_count") >= min_months).drop("run_no")


def duplicate_charges(transactions: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Find runs of identical charges, each at most ``gap_seconds`` after the previous one.

    Charges are grouped into time buckets of ``gap_seconds``. Identical charges in a bucket always belong to
    the same run, so they are pre-aggregated before the shuffle and only adjacent buckets are compared. The
    number of buckets per key is bounded by the time range, regardless of how often a charge repeats.
    """

    def is_within_gap(lag: LagAccessor) -> Column:
        return (
            F.unix_micros("first.txn_ts") - F.unix_micros(lag("last_ts"))
            <= gap_seconds * 10**6
        )

    charge_keys = ["account_id", "merchant_id", "amount", "currency"]
    time_buckets = (
        transactions.filter(
            (F.col("direction") == "debit") & F.isnotnull("merchant_id")
        )
        .groupBy(*charge_keys, periods_since_epoch("txn_ts", gap_seconds).alias("cell"))
        .agg(
            F.min(F.struct("txn_ts", "transaction_id")).alias("first"),
            F.max("txn_ts").alias("last_ts"),
            F.count("*").alias("charges"),
        )
    )
    runs = group_consecutive_rows(time_buckets, charge_keys, "cell", is_within_gap).agg(
        F.min("first").alias("first"),
        F.max("last_ts").alias("last_ts"),
        F.sum("charges").alias("charges"),
    )
    return runs.filter("charges > 1").select(
        F.col("first.transaction_id").alias("first_transaction_id"),
        "account_id",
        "merchant_id",
        "amount",
        F.col("first.txn_ts").alias("first_ts"),
        "last_ts",
        "charges",
        as_money(F.col("amount") * (F.col("charges") - 1)).alias("excess_amount"),
    )


def top_merchants(
    enriched: DataFrame, merchants: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top merchants by spend per month and category group, with their share of the group's total.

    The group total is an extra row ranked ahead of the merchants. This lets a single scan compute both, and
    each task only shuffles its local top rows per group.
    """
    group_keys = ["txn_month", "group_id"]
    merchant_cols = [*group_keys, "merchant_id", "merchant_name", "user_count"]
    merchant_spend = (
        enriched.filter(is_spending())
        .groupBy(*group_keys, "merchant_id")
        .agg(
            F.sum("amount").alias("spend"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .join(merchants, "merchant_id", "left")
        .groupingSets([merchant_cols, group_keys], *merchant_cols)
        .agg(
            as_money(F.sum("spend")).alias("total_spend"),
            F.grouping("merchant_id").alias("is_total"),
        )
        .filter("is_total = 1 OR merchant_name IS NOT NULL")
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("is_total"), F.desc("total_spend"), "merchant_id"
    )
    top_rows = merchant_spend.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n + 1)
    return top_rows.select(
        *group_keys,
        (F.col("place") - 1).alias("merchant_rank"),
        "merchant_id",
        "merchant_name",
        "total_spend",
        "user_count",
        percent_of(
            F.col("total_spend"), F.first("total_spend").over(rank_window)
        ).alias("share_pct"),
    ).filter("merchant_rank > 0")


def merchants_by_category(categories: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return each leaf category with the ids of the merchants that default to it, in ascending order."""
    category_merchants = merchants.groupBy(
        F.col("default_category_id").alias("category_id")
    ).agg(F.sort_array(F.collect_list("merchant_id")).alias("merchant_ids"))
    return (
        categories.dropna(subset="parent_category_id")
        .join(category_merchants, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            coalesce_empty_array("merchant_ids").alias("merchant_ids"),
        )
    )
