"""Append-only log of generated insights."""

import re
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.quality.constraints import has_invalid_value, has_missing_required_value
from hearthbook.sources.catalog import quote_identifier
from hearthbook.sources.files import Location
from hearthbook.sources.journal import Journal
from hearthbook.sources.schemas import SCHEMAS, schema_ddl
from hearthbook.sources.tables import read_parquet_dirs

INSIGHT_COLUMNS = tuple(SCHEMAS["insights"])
ID_BUCKETS = 4_096
_FILE_SCHEMA = schema_ddl("insights") + ", request_id bigint"


class InvalidInsights(ValueError):
    """The entire batch was rejected because a row has an unknown type or is missing a required value."""


def validate_run_id(run_id: str) -> str:
    """Check that the run id contains only path-safe characters, since it is used in directory names."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", run_id):
        raise ValueError(
            f"a run id has only letters, digits, '.', '_' and '-', not {run_id!r}"
        )
    return run_id


class InsightLog:
    """Insight store in which each append is one atomic journal entry and existing rows are never rewritten.

    ``<location>/entries`` is a plain Parquet table, partitioned by entry and run, that any tool can read.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._journal = Journal(Location(spark, location) / "entries")

    def insights(self) -> DataFrame:
        """Return a snapshot of the log."""
        return self._stored().select(*INSIGHT_COLUMNS)

    def stored_by(self, run_id: str) -> DataFrame:
        """Return the insights stored so far by the given run, with their ``request_id``."""
        return (
            self._stored()
            .filter(F.col("run_id") == run_id)
            .select(*INSIGHT_COLUMNS, "request_id")
        )

    def query(self) -> str:
        """Return SQL that lists the log's files on every execution, so a view over it never needs rebuilding."""
        self.start_from(read_parquet_dirs(self.spark, _FILE_SCHEMA))
        return f"SELECT {', '.join(INSIGHT_COLUMNS)} FROM parquet.{quote_identifier(self._journal.folder.uri)}"

    def create_view(self, name: str) -> None:
        """Register :meth:`query` as a temporary view in this session."""
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS {self.query()}"
        )

    def start_from(self, seed_df: DataFrame) -> "InsightLog":
        """Seed the log with existing insights, preserving their ids. No-op if the log is already initialized."""
        if self._journal.newest()[0] == 0:
            staging_dir, written_df = self._write(seed_df, "imported")
            (last_id,) = written_df.agg(F.max("insight_id")).first()
            self._journal.commit(staging_dir, 1, {"last_id": max(last_id or 0, 0)})
        return self

    def append(
        self,
        new_df: DataFrame,
        created_at: datetime,
        run_id: str | None = None,
        all_new: bool = False,
    ) -> int:
        """Append insights with new ids greater than all existing ones, and return the number of rows written.

        ``new_df`` has a unique ``request_id`` instead of ``insight_id`` and ``created_at``. Requests already
        stored under the same ``run_id`` are skipped, which makes the append idempotent. Set ``all_new`` to
        skip that anti-join when the requests are known to be new.
        """
        entry_number, metadata = self._journal.newest()
        if run_id is not None and not all_new:
            new_df = new_df.join(self.stored_by(run_id), "request_id", "anti")
        insights_df = new_df.withColumns(
            {
                "insight_id": _generate_insight_id(metadata.get("last_id", 0)),
                "created_at": F.lit(created_at),
            }
        )
        staging_dir, written_df = self._write(insights_df, run_id or uuid.uuid4().hex)

        is_invalid = has_missing_required_value("insights") | has_invalid_value(
            "insights"
        )
        row_count, invalid_count, last_id = written_df.agg(
            F.count("*"), F.count_if(is_invalid), F.max("insight_id")
        ).first()
        if invalid_count:
            raise InvalidInsights(
                f"{invalid_count} of {row_count} insights have an unknown type or lack a value"
            )
        if row_count:
            self._journal.commit(staging_dir, entry_number + 1, {"last_id": last_id})
        return row_count

    def _stored(self) -> DataFrame:
        """Read entries by explicit path: Spark treats two reads of a directory as equal even if files were added."""
        schema = f"{_FILE_SCHEMA}, run_id string"
        entries = self._journal.entries()
        return read_parquet_dirs(
            self.spark, schema, entries, basePath=str(self._journal.folder)
        )

    def _write(self, df: DataFrame, run_id: str) -> tuple[Location, DataFrame]:
        """Write rows to a new staging directory and return it along with the rows read back from it."""
        staging_dir = self._journal.draft()
        partition_path = str(staging_dir / f"run_id={validate_run_id(run_id)}")
        df.to(StructType.fromDDL(_FILE_SCHEMA)).sortWithinPartitions(
            "user_id"
        ).write.parquet(partition_path)
        return staging_dir, read_parquet_dirs(
            self.spark, _FILE_SCHEMA, [partition_path]
        )


def _generate_insight_id(last_id: int) -> Column:
    """Generate ids without a global sort: hash requests into buckets, number each bucket, then interleave them."""
    bucket = F.pmod(F.xxhash64("request_id"), F.lit(ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("request_id"))
        .cast("bigint")
    )
    return last_id + 1 + (row_number - 1) * ID_BUCKETS + bucket
