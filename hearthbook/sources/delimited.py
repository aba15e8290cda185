"""Read and write CSV files with a header, using a dialect that round-trips every value losslessly.

Embedded quotes are escaped by doubling, records end with LF and whitespace is preserved. An unquoted
empty field is null, and ``""`` is an empty string. Records may span lines, so files are not splittable
and each is read by one task. Export large tables as multiple files, as :func:`write_delimited` does.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.sources.schemas import SCHEMAS, schema_ddl
from hearthbook.sources.tables import SchemaMismatchError

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_delimited(
    df: DataFrame,
    path: str,
    records_per_file: int = 1_000_000,
    compression: str = "none",
) -> None:
    """Write CSV files to a new directory. The reader infers ``compression`` (e.g. gzip) from the file extension."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    writer = df.write.options(
        **_CSV_OPTIONS,
        timestampFormat=timestamp_format,
        maxRecordsPerFile=records_per_file,
    )
    writer.csv(path, compression=compression)


def read_delimited(
    spark: SparkSession,
    path: str,
    table: str,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read a source table from a CSV file or directory. The header may list any subset of columns, in any order.

    Missing columns are filled from ``defaults``, or with null. A record that does not match the
    declared types fails the job that reads it. The line ending (LF or CRLF) is detected from the header.
    """
    first_line = spark.read.text(path, lineSep="\n").first()
    dialect = (
        _CSV_OPTIONS | {"lineSep": "\r\n"}
        if first_line and first_line.value.endswith("\r")
        else _CSV_OPTIONS
    )
    header = spark.read.options(**dialect).csv(path).columns
    if unknown_columns := [column for column in header if column not in SCHEMAS[table]]:
        raise SchemaMismatchError(
            f"{path} has columns that {table} does not: {unknown_columns}"
        )
    # Use a random nullValue that matches no field; otherwise Spark also reads quoted empty strings as null.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    df = (
        spark.read.schema(schema_ddl(table, header))
        .options(**dialect, **strict_options)
        .csv(path)
    )
    return df.select(
        *[
            (
                column
                if column in header
                else F.lit((defaults or {}).get(column)).cast(data_type).alias(column)
            )
            for column, data_type in SCHEMAS[table].items()
        ]
    )
