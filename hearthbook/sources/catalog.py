"""Helpers for registering stored data as catalog views that other sessions can query without setup."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_empty_query(schema: StructType) -> str:
    """Build a zero-row query with the given schema, for a table that has no data files."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in schema
    )
    return f"SELECT {columns} WHERE false"


def create_or_alter_view(
    spark: SparkSession, database: str, view_name: str, query: str
) -> None:
    """Create a catalog view or update its query. Unlike replacing it, this never temporarily drops the view."""
    qualified_name = f"{quote_identifier(database)}.{quote_identifier(view_name)}"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(qualified_name) else 'CREATE'} VIEW {qualified_name} AS {query}"
    )
