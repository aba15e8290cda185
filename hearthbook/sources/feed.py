"""Parse and validate raw transaction feed records (deliveries) before they are stored."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.money import CENT
from hearthbook.operators.lookup import flag_known_ids
from hearthbook.sources.schemas import DEFAULT_CURRENCY, DIRECTIONS, SCHEMAS
from hearthbook.sources.scratch import materialize
from hearthbook.sources.tables import Tables

TRANSACTION_COLUMNS = tuple(SCHEMAS["bank_transactions"])
# Transaction columns used by the monthly marts.
POSTED_COLUMNS = (
    "transaction_id",
    "account_id",
    "txn_ts",
    "amount",
    "direction",
    "category_id",
)
VERSION_COLUMNS = ("received_at", "feed_id")

_LOOKUP_TABLES = {
    "account_id": "accounts",
    "category_id": "categories",
    "merchant_id": "merchants",
}
_LOCAL_TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}"
)
_ZONE_PATTERN = r"Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with an optional Z or offset (default UTC). Return null for other formats."""
    zoned_text = F.when(
        text.rlike(rf"\A{_LOCAL_TIME_PATTERN}({_ZONE_PATTERN})\z"), text
    ).when(text.rlike(rf"\A{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return zoned_text.try_cast("timestamp")


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal, rounding half up to cents. Return null if it is invalid, non-positive or overflows."""
    amount = F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text).try_cast(
        "decimal(12,2)"
    )
    return F.when(amount >= CENT, amount)


def with_typed_values(feed_df: DataFrame) -> DataFrame:
    """Parse the timestamp and amount and fill in the default currency, to match stored transactions."""
    return feed_df.withColumns(
        {
            "txn_ts": parse_timestamp(F.col("txn_ts")),
            "amount": parse_amount(F.col("amount")),
            "currency": F.coalesce("currency", F.lit(DEFAULT_CURRENCY)),
        }
    )


def latest_version(
    columns: Sequence[str] = TRANSACTION_COLUMNS + VERSION_COLUMNS,
) -> Column:
    """Return an aggregate that selects a transaction's latest version. Rows with null version columns rank oldest."""
    return F.max_by(F.struct(*columns), F.struct(*VERSION_COLUMNS))


def with_null_delivery_columns(transactions_df: DataFrame) -> DataFrame:
    """Add null version columns to stored transactions so they match the schema of valid deliveries."""
    feed_schema = SCHEMAS["transaction_feed"]
    null_columns = [
        F.lit(None).cast(feed_schema[column]).alias(column)
        for column in VERSION_COLUMNS
    ]
    return transactions_df.select(*TRANSACTION_COLUMNS, *null_columns)


@dataclass(frozen=True)
class Deliveries:
    """Deduplicated, parsed deliveries. ``reason`` names the first column that failed validation, or is null."""

    rows: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.rows.filter(F.col("reason").isNull()).select(
            *TRANSACTION_COLUMNS, *VERSION_COLUMNS
        )

    @property
    def rejected(self) -> DataFrame:
        """Invalid deliveries with their raw values and rejection reason."""
        return self.rows.filter(F.col("reason").isNotNull()).select(
            *[
                (
                    F.col(f"sent.{column}")
                    if column in ("txn_ts", "amount", "currency")
                    else column
                )
                for column in SCHEMAS["transaction_feed"]
            ],
            "reason",
        )

    def materialized(self) -> "Deliveries":
        """Return a materialized copy so repeated reads do not rerun validation."""
        return Deliveries(materialize(self.rows, "deliveries"))


def validate_deliveries(feed_df: DataFrame, lookups: Tables) -> Deliveries:
    """Deduplicate and validate deliveries. ``lookups`` must contain accounts, categories and merchants."""
    deduplicated_df = feed_df.dropDuplicates(["feed_id"]).withColumn(
        "sent", F.struct("txn_ts", "amount", "currency")
    )
    lookup_ids = {
        column: lookups[table].select(column)
        for column, table in _LOOKUP_TABLES.items()
    }
    flagged_df = flag_known_ids(
        with_typed_values(deduplicated_df), lookup_ids, spread_by="feed_id"
    )
    validation_rules = {
        "transaction_id": F.col("transaction_id").isNotNull(),
        "account_id": F.col("known_account_id"),
        "txn_ts": F.col("txn_ts").isNotNull(),
        "amount": F.col("amount").isNotNull(),
        "direction": F.col("direction").isNotNull()
        & F.col("direction").isin(*DIRECTIONS),
        "category_id": F.col("known_category_id"),
        "merchant_id": F.col("merchant_id").isNull() | F.col("known_merchant_id"),
        "currency": F.length("currency") == 3,
    }
    reason = F.coalesce(
        *[F.when(~is_valid, column) for column, is_valid in validation_rules.items()]
    )
    return Deliveries(
        flagged_df.select(*deduplicated_df.columns, reason.alias("reason"))
    )
