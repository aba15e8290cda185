"""Helpers for reading a corpus and joining results to its documents without shuffling their text."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

BROADCAST_BYTES = 32 << 20
_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from a corpus folder: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document belongs to the given deterministic fold. A document with a null id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names.

    The struct is unpacked by a generator so that downstream filters and projections do not re-evaluate it.
    """
    unpacked = F.inline(F.array(fields))
    names = rows.select(unpacked).columns
    temp_names = [_temp_column_name() for _ in names]
    return (
        rows.select("*", unpacked.alias(*temp_names))
        .withColumns(dict(zip(names, map(F.col, temp_names))))
        .drop(*temp_names)
    )


def updated_text_fields(docs: DataFrame, new_text: Column) -> list[Column]:
    """Return ``text`` replaced by ``new_text`` where that is not null, and a matching ``n_chars`` if ``docs`` has it."""
    fields = [F.coalesce(new_text, "text").alias("text")]
    if "n_chars" in docs.columns:
        fields.append(
            F.coalesce(
                F.length(new_text).cast(docs.schema["n_chars"].dataType), "n_chars"
            ).alias("n_chars")
        )
    return fields


def document_key() -> list[Column]:
    """Return the non-null join key ``doc, digest``, shared only by rows with equal id and text. Null ids sort last."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return [doc.alias("doc"), F.xxhash64("text").alias("digest")]


def attach(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Add ``build_fields(result)`` to each document; ``result`` is its row of ``results`` as a struct, or null.

    ``results`` must be materialized and have at most one row per :func:`document_key`.
    """
    temp_name = _temp_column_name()
    result = F.col(temp_name)
    doc, digest = document_key()
    packed = broadcast_if_small(results).select(F.struct("*").alias(temp_name))
    joined = docs.join(
        packed, (doc == result["doc"]) & (digest == result["digest"]), "left"
    )
    return with_struct_fields(joined, build_fields(result)).drop(temp_name)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough; larger ones use a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of a materialized DataFrame is at most ``BROADCAST_BYTES``.

    The other side of these joins is the corpus text, so a broadcast saves far more than Spark's default
    threshold assumes. Array columns must hold numbers or pairs of numbers.
    """
    row_bytes = F.lit(16)
    for field in rows.schema:
        variable_bytes = F.lit(0)
        if isinstance(field.dataType, ArrayType):
            variable_bytes = F.array_size(field.name).cast("long") * 32
        elif isinstance(field.dataType, (StringType, BinaryType)):
            variable_bytes = F.octet_length(field.name).cast("long")
        row_bytes += 8 + F.coalesce(variable_bytes, F.lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` ids labelled 0 or 1, returning ``draw``, ``text`` and ``label`` for their documents.

    The ids with the lowest hash (``draw``) are selected, so the sample does not depend on partitioning or row order.
    Conflicting labels resolve to 1.
    """
    valid_labels = labels.filter(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    # Prefilter to hashes that could be among the lowest, so the top-k task's input stays small at any scale.
    fraction = (2 * max_rows + 100) / max(
        valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0], 1
    )
    candidates = valid_labels.withColumn("draw", F.xxhash64("doc_id")).filter(
        F.col("draw") / 2.0**64 + 0.5 <= fraction
    )
    sampled = candidates.groupBy("doc_id", "draw").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled = sampled.orderBy("draw").limit(max_rows)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .select("draw", "text", "label")
    )


def _temp_column_name() -> str:
    return f"column_{uuid.uuid4().hex}"
