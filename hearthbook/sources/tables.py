"""Look up source tables by name and read them with their declared schemas."""

from abc import abstractmethod
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthbook.sources.catalog import quote_identifier
from hearthbook.sources.files import Location
from hearthbook.sources.schemas import SCHEMAS, schema_ddl

Tables = Mapping[str, DataFrame]

# Stored types that can be read losslessly as the declared type. Timestamps without a time zone are treated as UTC.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "timestamp": {"timestamp_ntz"},
}


class MissingTableError(KeyError):
    """A required table does not exist."""

    def __str__(self) -> str:
        return self.args[0]


class SchemaMismatchError(ValueError):
    """A source's columns or data types do not match its declared schema."""


class StoredTables(Tables):
    """Tables backed by persistent storage, which can be reloaded and referenced in SQL."""

    @abstractmethod
    def reopened(self) -> "StoredTables":
        """Return the tables reloaded from storage. Existing DataFrames keep their original file listing."""

    @abstractmethod
    def query(self, table: str) -> str | None:
        """Return SQL that reads the table from any session sharing this catalog, or None if unsupported."""


def reopened(tables: Tables) -> Tables:
    """Reload stored tables; return any other mapping unchanged."""
    return tables.reopened() if isinstance(tables, StoredTables) else tables


def get_table_sql(tables: Tables, table: str) -> str | None:
    """Return SQL that reads a stored table, or None for a session-local DataFrame."""
    return tables.query(table) if isinstance(tables, StoredTables) else None


class SourceFolder(StoredTables):
    """Source tables in one directory, each stored as a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            location = self._folder / f"{table}.parquet"
            if table not in SCHEMAS or not location.exists():
                raise MissingTableError(f"no source table {table!r} in {self._folder}")
            verify_schema(
                table,
                _read_stored_schema(self._spark, str(location), location.modified_at()),
            )
            self._opened[table] = self._spark.read.schema(schema_ddl(table)).parquet(
                str(location)
            )
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        file_names = self._folder.names("*.parquet")
        return (table for table in SCHEMAS if f"{table}.parquet" in file_names)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def reopened(self) -> "SourceFolder":
        return SourceFolder(self._spark, str(self._folder))

    def query(self, table: str) -> str:
        location = self._folder / f"{table}.parquet"
        declared_types = self[table].dtypes
        stored_schema = _read_stored_schema(
            self._spark, str(location), location.modified_at()
        )
        ntz_columns = {
            field.name.lower()
            for field in stored_schema
            if field.dataType.simpleString() == "timestamp_ntz"
        }
        expressions = {
            name: f"concat({name}, 'Z')" if name in ntz_columns else name
            for name, _ in declared_types
        }
        columns = ", ".join(
            f"CAST({expressions[name]} AS {data_type}) AS {name}"
            for name, data_type in declared_types
        )
        return f"SELECT {columns} FROM parquet.{quote_identifier(location.uri)}"


class CombinedSources(ChainMap, StoredTables):
    """Tables from multiple sources, such as a database and a directory. Earlier sources take precedence."""

    def __missing__(self, table: str) -> DataFrame:
        raise MissingTableError(f"no source has the table {table!r}")

    def reopened(self) -> "CombinedSources":
        return CombinedSources(*map(reopened, self.maps))

    def query(self, table: str) -> str | None:
        return next(
            (get_table_sql(source, table) for source in self.maps if table in source),
            None,
        )


def read_parquet_dirs(
    spark: SparkSession,
    schema: StructType | str,
    paths: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read Parquet data from the given directories, or return an empty DataFrame if none are given."""
    if paths:
        return spark.read.schema(schema).options(**options).parquet(*paths)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    )


def verify_schema(table: str, stored_schema: StructType) -> None:
    """Raise if a declared column is missing or has an incompatible type.

    Without this check, Spark would silently read a missing column as nulls.
    """
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored_schema
    }
    errors = []
    for column, declared_type in SCHEMAS[table].items():
        if column not in stored_types:
            errors.append(f"{column} is missing")
        elif stored_types[column] != declared_type and stored_types[
            column
        ] not in _COMPATIBLE_TYPES.get(declared_type, ()):
            errors.append(f"{column} is {stored_types[column]}, not {declared_type}")
    if errors:
        raise SchemaMismatchError(f"source table {table}: " + "; ".join(errors))


@lru_cache(maxsize=256)
def _read_stored_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Read the Parquet schema, cached by path and modification time because reading a footer runs a Spark job."""
    return spark.read.parquet(path).schema
