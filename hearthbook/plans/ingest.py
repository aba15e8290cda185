"""Transaction feed ingestion: store valid deliveries, quarantine invalid ones, and upsert the latest versions.

These steps only stage changes in a :class:`TableSet`. The caller publishes it, so the deliveries and
everything derived from them are committed atomically.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.dates import utc_date, utc_month
from hearthbook.operators.compose import run_concurrently
from hearthbook.operators.ranges import EvenRanges, build_range_filter
from hearthbook.operators.sizing import estimate_task_count
from hearthbook.sources.feed import (
    VERSION_COLUMNS,
    Deliveries,
    with_null_delivery_columns,
    latest_version,
    validate_deliveries,
)
from hearthbook.sources.published import TableLayout, TableSet
from hearthbook.sources.tables import Tables

DELIVERIES = "deliveries"
QUARANTINE = "quarantine"
TRANSACTIONS = "bank_transactions"

# Within each month, blocks of IDS_PER_TURN consecutive IDs are assigned to the partitions round-robin.
PARTITIONS_PER_MONTH = 64
IDS_PER_TURN = 1 << 20


def record_deliveries(tables: TableSet, deliveries: Deliveries) -> DataFrame:
    """Idempotently append each delivery to the deliveries or quarantine table, and return the new valid rows."""
    daily_layout = TableLayout(utc_date("received_at"), ["feed_id"])
    # A redelivered record has the same timestamp, so deduplication only needs to scan these date partitions.
    date_partitions = (
        daily_layout.parts_of(deliveries.rows) if DELIVERIES in tables else set()
    )

    def append_new_rows(destination: tuple[str, DataFrame]) -> DataFrame:
        table_name, df = destination
        return tables.append(
            table_name,
            tables.unseen(table_name, df, ["feed_id"], date_partitions),
            daily_layout,
        )

    destinations = [(DELIVERIES, deliveries.valid), (QUARANTINE, deliveries.rejected)]
    return run_concurrently(tables.spark, append_new_rows, destinations)[0]


def merge_feed(
    tables: TableSet, feed: DataFrame, lookups: Tables, initial: DataFrame | None = None
) -> None:
    """Upsert the latest valid version of each transaction. Previously merged deliveries are ignored.

    The first merge seeds the table from ``initial``. Later merges scan only the incoming ID ranges for existing
    versions, rewrite only the partitions in which a row is superseded, and append to the others.

    In addition to the latest delivery's values, each row has its count of valid deliveries
    (``versions``) and its ``origin``: 'kept' or 'updated' if it was in ``initial``, otherwise 'inserted'.
    """
    bucket = F.pmod(
        F.call_function("div", F.col("transaction_id"), F.lit(IDS_PER_TURN)),
        F.lit(PARTITIONS_PER_MONTH),
    )
    layout = TableLayout(
        F.concat_ws("_", utc_month("txn_ts"), bucket), ["transaction_id"]
    )
    new_df = record_deliveries(
        tables, validate_deliveries(feed, lookups).materialized()
    )
    ids_df = new_df.select("transaction_id").distinct()

    if TRANSACTIONS in tables:
        partitions = set()
        if (range_filter := build_range_filter(new_df, "transaction_id")) is not None:
            partitions = layout.parts_of(
                tables[TRANSACTIONS]
                .filter(range_filter)
                .join(ids_df, "transaction_id", "semi")
            )
        stored = tables.read(TRANSACTIONS, partitions)
    else:
        partitions = None
        stored = with_null_delivery_columns(
            new_df.limit(0) if initial is None else initial
        ).withColumns({"versions": F.lit(0).cast("bigint"), "origin": F.lit("kept")})

    tables.replace(TRANSACTIONS, _upsert_deliveries(stored, new_df), layout, partitions)


def _upsert_deliveries(stored: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the latest version of each delivered transaction, plus all other stored rows unchanged.

    The stored rows are shuffled once, range-partitioned by ID. Each task therefore sorts a bounded number of
    rows and writes only the few table partitions that overlap its range.
    """
    incoming_df = (
        new_df.groupBy("transaction_id")
        .agg(latest_version().alias("newest"), F.count("*").alias("versions"))
        .select(
            "newest.*",
            "versions",
            F.lit("inserted").alias("origin"),
            F.lit(True).alias("is_new"),
        )
    )
    ids_df = stored.select("transaction_id").union(new_df.select("transaction_id"))
    id_ranges = EvenRanges.of(ids_df, estimate_task_count(ids_df))
    combined_df = stored.withColumn("is_new", F.lit(False)).unionByName(incoming_df)
    combined_df = id_ranges.numbered(
        combined_df, "transaction_id", "id_range"
    ).repartitionById(id_ranges.count, "id_range")

    recency_window = Window.partitionBy("transaction_id", "id_range").orderBy(
        *map(F.desc, VERSION_COLUMNS)
    )
    all_versions_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = combined_df.withColumns(
        {
            "recency": F.row_number().over(recency_window),
            "delivered": F.max("is_new").over(all_versions_window),
            "all_versions": F.sum("versions").over(all_versions_window),
            "inserted": F.min(F.col("origin") == "inserted").over(all_versions_window),
        }
    )
    is_unchanged = ~F.col("delivered")
    audit_columns = {
        "versions": F.when(is_unchanged, F.col("versions")).otherwise(
            F.col("all_versions")
        ),
        "origin": F.when(is_unchanged, F.col("origin"))
        .when(F.col("inserted"), "inserted")
        .otherwise("updated"),
    }
    return (
        ranked_df.filter(is_unchanged | (F.col("recency") == 1))
        .withColumns(audit_columns)
        .select(*stored.columns)
    )
