"""SCD Type 2 history of mart rows, supporting point-in-time queries of previously reported data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthbook.sources.published import TableLayout, TableSet

_CHANGES_TABLE = "changes"


class MartHistory:
    """Append-only change log for any mart with a unique ``key``. Each snapshot appends only the changed rows.

    A version's end date is derived from the next change to its key, so stored rows are never rewritten.
    """

    def __init__(self, spark: SparkSession, location: str, key: Sequence[str]):
        self._spark = spark
        self._location = location
        self._key = list(key)

    def record(self, snapshot: DataFrame, snapshot_date: date | None) -> bool:
        """Record a full snapshot; only the first may be undated. Return False unless it is newer than the last one."""
        tables = TableSet(self._spark, self._location)
        date_ordinal = snapshot_date.toordinal() if snapshot_date else 0
        if date_ordinal <= tables.notes.get("last_day", -1):
            return False
        incoming = snapshot.select(
            *self._key, F.struct(*snapshot.drop(*self._key).columns).alias("now")
        )
        existing = (
            tables[_CHANGES_TABLE]
            if _CHANGES_TABLE in tables
            else self._no_changes(incoming)
        )
        # A single groupBy over the union compares both sides and matches keys null-safely.
        comparison = incoming.unionByName(existing, allowMissingColumns=True).groupBy(
            *self._key
        )
        comparison = comparison.agg(
            F.any_value("now", True).alias("now"),
            F.max_by("figures", "snapshot_no").alias("before"),
            F.zeroifnull(F.max("version_no")).alias("versions"),
        )
        changes = comparison.filter("NOT now <=> before").select(
            *self._key,
            F.col("now").alias("figures"),
            F.when(F.isnotnull("now"), F.col("versions") + 1).alias("version_no"),
            F.lit(tables.version + 1).alias("snapshot_no"),
            F.lit(snapshot_date and snapshot_date.isoformat())
            .cast("date")
            .alias("valid_from"),
        )
        tables.append(
            _CHANGES_TABLE, changes, TableLayout(F.col("snapshot_no"), self._key)
        )
        tables.notes["last_day"] = date_ordinal
        tables.publish()
        return True

    def versions(self) -> DataFrame:
        """Return all row versions with ``version_no``, ``valid_from`` and ``valid_to`` (null for current rows)."""
        valid_to = F.lead("valid_from").over(
            Window.partitionBy(*self._key).orderBy("snapshot_no")
        )
        changes = TableSet(self._spark, self._location)[_CHANGES_TABLE].withColumn(
            "valid_to", valid_to
        )
        return changes.dropna(subset="figures").select(
            *self._key, "version_no", "valid_from", "valid_to", "figures.*"
        )

    def as_of(self, as_of_date: date) -> DataFrame:
        """Reconstruct the mart as of the given date, including that date's snapshot."""
        changes = TableSet(self._spark, self._location)[_CHANGES_TABLE]
        changes_to_date = changes.filter(
            F.isnull("valid_from")
            | (F.col("valid_from") <= F.lit(as_of_date.isoformat()).cast("date"))
        )
        latest = changes_to_date.groupBy(*self._key).agg(
            F.max_by("figures", "snapshot_no").alias("figures")
        )
        return latest.filter(F.isnotnull("figures")).select(*self._key, "figures.*")

    def _no_changes(self, incoming: DataFrame) -> DataFrame:
        version_cols = dict.fromkeys(["version_no", "snapshot_no"], F.lit(0))
        return (
            incoming.limit(0)
            .withColumnRenamed("now", "figures")
            .withColumns(version_cols)
        )
