"""Skew-aware joins between a fact table and a lookup table with one row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this size are not salted; Spark chooses the join strategy.
SMALL_TABLE_ROWS = 100_000

# A key is hot if its row count, estimated from a sample, is at least HOT_ROWS and in the top MAX_HOT_KEYS.
HOT_ROWS = 2_000
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.01

MAX_SUMMARY_REPLICAS = 256
_SALT_COLUMN = "lookup_salt"


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys in ``facts`` if ``table`` is large.

    The size of ``table`` is checked eagerly, so pass a materialized table or a projection or filter of one. A
    broadcast is never forced. ``spread_by`` is the column hashed for the salt and should vary within a join key,
    such as the fact ID. When chaining lookups, pass the original facts as ``skewed_like`` so that sampling for
    hot keys does not recompute earlier joins.
    """
    if is_small(table):
        return facts.join(table, list(keys), how)

    key_hash = F.xxhash64(
        *[F.col(key).try_cast(facts.schema[key].dataType) for key in keys]
    )
    hot_keys = _sample_hot_keys(facts if skewed_like is None else skewed_like, key_hash)
    if not hot_keys:
        return facts.join(table, list(keys), how)

    # Spread each hot key's facts across all partitions. Only lookup rows for hot keys are replicated.
    num_salts = F.when(
        key_hash.isin(hot_keys), 4 * _get_shuffle_partitions(facts)
    ).otherwise(1)
    salted_df, replicated_df = _salt_join_inputs(facts, table, num_salts, spread_by)
    # Without the merge hint, Spark may broadcast a small fact table, putting each hot key back in a single task.
    return salted_df.join(replicated_df.hint("merge"), [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def join_summaries(
    rows: DataFrame, summaries: DataFrame, group: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Join each row to its group's summary row. Intended for low-cardinality keys where every key is hot.

    Spark broadcasts the summaries if they are small enough. Otherwise, salting splits every group across tasks.
    """
    num_salts = F.lit(min(_get_shuffle_partitions(rows), MAX_SUMMARY_REPLICAS))
    salted_df, replicated_df = _salt_join_inputs(rows, summaries, num_salts, spread_by)
    return salted_df.join(replicated_df, [*group, _SALT_COLUMN]).drop(_SALT_COLUMN)


def flag_known_ids(
    facts: DataFrame, ids: Mapping[str, DataFrame], *, spread_by: str
) -> DataFrame:
    """Add a ``known_<column>`` flag for each column in ``ids``, true if the value exists in its lookup table.

    Each lookup table must have a single column with no duplicates.
    """
    flagged_df = facts
    for column, table in ids.items():
        flag_col = f"known_{column}"
        known_ids_df = table.toDF(column).withColumn(flag_col, F.lit(True))
        flagged_df = lookup_join(
            flagged_df,
            known_ids_df,
            [column],
            spread_by=spread_by,
            how="left",
            skewed_like=facts,
        )
        flagged_df = flagged_df.withColumn(flag_col, F.isnotnull(flag_col))
    return flagged_df


def is_small(table: DataFrame) -> bool:
    """Return whether the table has at most ``SMALL_TABLE_ROWS`` rows. Reads no columns and stops past the limit."""
    return table.select().offset(SMALL_TABLE_ROWS).isEmpty()


def _sample_hot_keys(rows: DataFrame, value: Column) -> list[int]:
    """Detect hot keys from a sample. Missing a key affects only load balancing, not the join result."""
    counts_df = (
        rows.select(value.alias("value"))
        .sample(SAMPLE_FRACTION, seed=1)
        .groupBy("value")
        .count()
    )
    hot_keys_df = counts_df.filter(
        F.col("count") >= HOT_ROWS * SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    return [row.value for row in hot_keys_df.take(MAX_HOT_KEYS)]


def _salt_join_inputs(
    facts: DataFrame, table: DataFrame, num_salts: Column, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each fact row and replicate each lookup row once per salt value of its key."""
    salted_df = facts.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    return salted_df, table.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
